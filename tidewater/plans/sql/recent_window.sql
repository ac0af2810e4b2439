-- needs: works_current
SELECT id, publication_date, updated_date, source FROM works WHERE publication_date >= DATE '2026-09-06'
