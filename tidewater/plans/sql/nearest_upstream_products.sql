-- needs: lineage_walk
SELECT node_id, name, upstream_products FROM upstream
