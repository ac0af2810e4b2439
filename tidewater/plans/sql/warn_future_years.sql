-- needs: works_current
SELECT work_id, publication_year, publication_date FROM staged_works WHERE is_beyond_current_year
