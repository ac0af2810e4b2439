-- Per product, the first products on every upward path: a recursive walk whose
-- UNION drops (start, node) pairs already seen, so cycles end; nodes missing from
-- lineage_nodes and products are not walked past.
RECURSIVE known AS (SELECT node_id, name, coalesce(is_product, false) AS m FROM lineage_nodes),
starts AS (SELECT node_id, name FROM known WHERE m),
walk(start_id, node_id) AS (
  SELECT s.node_id, e.parent_id FROM starts s JOIN lineage_edges e ON e.child_id = s.node_id
  UNION
  SELECT w.start_id, e.parent_id FROM walk w
  JOIN known k ON k.node_id = w.node_id AND NOT k.m
  JOIN lineage_edges e ON e.child_id = w.node_id
),
found AS (SELECT DISTINCT w.start_id, k.name FROM walk w JOIN known k ON k.node_id = w.node_id WHERE k.m),
upstream AS (
  SELECT s.node_id, s.name,
    coalesce((SELECT list(f.name ORDER BY f.name) FROM found f WHERE f.start_id = s.node_id), []) AS upstream_products
  FROM starts s
)
