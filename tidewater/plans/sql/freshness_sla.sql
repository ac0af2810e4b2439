SELECT n.name, n.kind, n.sla_hours, w.last_written_at,
  (epoch_us(TIMESTAMP '2026-10-06 12:00:00') - epoch_us(w.last_written_at)) / 3600000000.0 AS age_hours,
  CASE WHEN w.last_written_at IS NULL THEN 'unknown'
       WHEN n.sla_hours IS NULL THEN 'no target'
       WHEN (epoch_us(TIMESTAMP '2026-10-06 12:00:00') - epoch_us(w.last_written_at)) / 3600000000.0 <= n.sla_hours THEN 'on time'
       ELSE 'late' END AS state
FROM lineage_nodes n
LEFT JOIN (SELECT name, max(written_at) AS last_written_at FROM table_writes GROUP BY name) w ON w.name = n.name
WHERE coalesce(n.is_product, false)
