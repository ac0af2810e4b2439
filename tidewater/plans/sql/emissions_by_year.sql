-- needs: release_landing, air_release_history
SELECT reporting_year AS year, coalesce(sum(chemical_co2_tonnes), 0.0) AS chemical_co2_tonnes,
  coalesce(sum(polymer_co2_tonnes), 0.0) AS polymer_co2_tonnes,
  CAST(coalesce(sum(polymer_facilities), 0) AS BIGINT) AS polymer_facilities,
  count(DISTINCT country_code) AS countries
FROM chemical GROUP BY reporting_year
