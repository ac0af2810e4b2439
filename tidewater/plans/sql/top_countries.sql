-- needs: works_current
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY last_year_works DESC, name) AS INTEGER) AS rank, * FROM (
    SELECT b.country_code, c.country_name AS name,
      CAST(coalesce(sum(works) FILTER (WHERE publication_year = 2025), 0) AS BIGINT) AS last_year_works,
      list({'year': publication_year, 'works': works} ORDER BY publication_year) AS series
    FROM by_country_year b JOIN country_codes c ON c.country_code = b.country_code
    WHERE publication_year BETWEEN 2010 AND 2025 GROUP BY b.country_code, c.country_name))
WHERE rank <= 8
