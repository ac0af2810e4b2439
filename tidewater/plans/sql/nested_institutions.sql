-- needs: works_current
SELECT id, updated_date, institution_ids, country_codes FROM snap_flat
