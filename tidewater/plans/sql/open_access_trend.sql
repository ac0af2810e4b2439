-- needs: works_current
SELECT publication_year AS year,
  sum(open_access_works) FILTER (WHERE country_code IN (SELECT country_code FROM country_codes))
    / nullif(sum(works) FILTER (WHERE country_code IN (SELECT country_code FROM country_codes)), 0) AS europe_share,
  sum(open_access_works) / nullif(sum(works), 0) AS world_share
FROM by_country_year WHERE publication_year BETWEEN 2010 AND 2025 GROUP BY publication_year
