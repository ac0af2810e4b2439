-- needs: works_current, release_landing, air_release_history
SELECT 'output_growth' AS finding,
  CASE WHEN c >= 0 THEN '↑' ELSE '↓' END || ' ' || CAST(CAST(round_even(abs(c) * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS value
FROM (SELECT count(*) FILTER (WHERE is_xpac = false AND publication_year = 2025)
             / count(*) FILTER (WHERE is_xpac = false AND publication_year = 2015) - 1 AS c,
             count(*) FILTER (WHERE is_xpac = false AND publication_year = 2025) AS a,
             count(*) FILTER (WHERE is_xpac = false AND publication_year = 2015) AS b
      FROM works)
WHERE a <> 0 AND b <> 0
UNION ALL
SELECT 'open_access', CAST(CAST(round_even(s25 * 100, 0) AS BIGINT) AS VARCHAR) || '%'
FROM (SELECT
        sum(open_access_works) FILTER (WHERE publication_year = 2025 AND country_code IN (SELECT country_code FROM country_codes))
          / nullif(sum(works) FILTER (WHERE publication_year = 2025 AND country_code IN (SELECT country_code FROM country_codes)), 0) AS s25,
        sum(open_access_works) FILTER (WHERE publication_year = 2010 AND country_code IN (SELECT country_code FROM country_codes))
          / nullif(sum(works) FILTER (WHERE publication_year = 2010 AND country_code IN (SELECT country_code FROM country_codes)), 0) AS s10
      FROM by_country_year)
WHERE s25 IS NOT NULL AND s10 IS NOT NULL
UNION ALL
SELECT 'rising_topic', '+' || printf('%.1f', round_even(change * 100, 1)) || ' pp' FROM (
  SELECT share - share_before AS change FROM (
    SELECT topic_name,
      coalesce(sum(share_of_year) FILTER (WHERE publication_year = 2015), 0.0) AS share_before,
      coalesce(sum(share_of_year) FILTER (WHERE publication_year = 2025), 0.0) AS share
    FROM trends WHERE publication_year IN (2015, 2025) GROUP BY topic_name)
  WHERE greatest(share_before, share) >= 0.02 AND share - share_before > 0
  ORDER BY share - share_before DESC, topic_name LIMIT 1)
UNION ALL
SELECT 'like_for_like', CASE WHEN change < 0 THEN '↓' ELSE '↑' END || ' '
  || CAST(CAST(round_even(abs(change) * 100, 0) AS BIGINT) AS VARCHAR) || '%'
FROM (SELECT sum(l.chemical_co2_tonnes) / sum(b.chemical_co2_tonnes) - 1 AS change
      FROM (SELECT * FROM chemical WHERE reporting_year = 2019
              AND chemical_co2_tonnes IS NOT NULL AND chemical_co2_tonnes <> 0) b
      JOIN (SELECT * FROM chemical WHERE reporting_year = (SELECT max(reporting_year) FROM chemical)
              AND reporting_year <> 2019 AND chemical_co2_tonnes IS NOT NULL AND chemical_co2_tonnes <> 0) l
        ON b.country_code IS NOT DISTINCT FROM l.country_code
      HAVING count(*) > 0 AND sum(b.chemical_co2_tonnes) <> 0)
