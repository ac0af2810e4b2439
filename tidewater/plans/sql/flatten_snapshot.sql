-- needs: works_current
SELECT * EXCLUDE (partition_date) FROM snap_flat
