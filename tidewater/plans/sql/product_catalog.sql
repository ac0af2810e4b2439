-- needs: lineage_walk
SELECT CAST(row_number() OVER (ORDER BY
    CASE n.domain WHEN 'research' THEN 0 WHEN 'sustainability' THEN 1 WHEN 'shared' THEN 2 ELSE 3 END,
    n.domain, CASE n.kind WHEN 'source' THEN 0 WHEN 'model' THEN 1 ELSE 2 END, n.name) AS INTEGER) AS rank,
  n.name, n.kind, n.domain, n.owner, n.sla_hours, n.contract,
  coalesce(regexp_replace(regexp_replace(n.description, '{ws}+', ' ', 'g'), '^ | $', '', 'g'), '') AS description,
  (SELECT count(DISTINCT e.child_id) FROM lineage_edges e JOIN lineage_nodes t ON t.node_id = e.child_id
    WHERE e.parent_id = n.node_id AND t.kind = 'test') AS tests,
  coalesce((SELECT list(DISTINCT p.name ORDER BY p.name) FROM lineage_edges e
            JOIN lineage_nodes p ON p.node_id = e.parent_id WHERE e.child_id = n.node_id), []) AS built_from,
  u.upstream_products,
  list_transform(n.columns, lambda c: {'name': c.name, 'type': c.type,
    'description': regexp_replace(regexp_replace(c.description, '{ws}+', ' ', 'g'), '^ | $', '', 'g')}) AS columns
FROM lineage_nodes n JOIN upstream u ON u.node_id = n.node_id
WHERE coalesce(n.is_product, false) AND n.kind IN ('model', 'source')
