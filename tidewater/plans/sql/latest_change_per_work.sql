-- needs: works_current
SELECT * EXCLUDE (partition_date) FROM snap_flat
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST, {tiebreak}) = 1
