-- needs: release_landing, air_release_history
SELECT CAST(2019 AS BIGINT) AS base_year, max(l.reporting_year) AS year, count(*) AS countries,
  sum(b.chemical_co2_tonnes) AS before_tonnes, sum(l.chemical_co2_tonnes) AS after_tonnes,
  sum(l.chemical_co2_tonnes) / sum(b.chemical_co2_tonnes) - 1 AS change
FROM (SELECT * FROM chemical WHERE reporting_year = 2019
        AND chemical_co2_tonnes IS NOT NULL AND chemical_co2_tonnes <> 0) b
JOIN (SELECT * FROM chemical WHERE reporting_year = (SELECT max(reporting_year) FROM chemical)
        AND reporting_year <> 2019 AND chemical_co2_tonnes IS NOT NULL AND chemical_co2_tonnes <> 0) l
  ON b.country_code IS NOT DISTINCT FROM l.country_code
HAVING count(*) > 0 AND sum(b.chemical_co2_tonnes) <> 0
