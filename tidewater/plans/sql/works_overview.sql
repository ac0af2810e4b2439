-- needs: works_current
SELECT count(*) FILTER (WHERE is_xpac = false) AS works,
  count(*) FILTER (WHERE is_xpac = false AND publication_year = 2025) AS works_last_year,
  count(*) FILTER (WHERE is_xpac = false AND publication_year = 2015) AS works_base_year
FROM works
