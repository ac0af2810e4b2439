-- needs: works_current
SELECT * EXCLUDE (partition_date) FROM snap_flat
WHERE partition_date > '2026-03-31' AND partition_date <= '2026-09-23'
  AND (in_scope OR id IN (
    SELECT id FROM snap_flat
    WHERE partition_date > '2000-01-01' AND partition_date <= '2026-03-31' AND in_scope
      AND id NOT IN (SELECT work_id FROM deleted_works WHERE deleted_date > '2000-01-01')))
