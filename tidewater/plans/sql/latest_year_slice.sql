-- needs: works_current, release_landing, air_release_history
SELECT e.country_code, CAST(coalesce(w.works, 0) AS BIGINT) AS polymer_works, e.polymer_facilities,
  e.polymer_co2_tonnes, e.chemical_co2_tonnes, w.sdg_tagged_share,
  coalesce(coalesce(w.works, 0) > 0 AND e.polymer_co2_tonnes > 0, false) AS plotted
FROM chemical e LEFT JOIN by_country_year w
  ON w.country_code = e.country_code AND w.publication_year = e.reporting_year
WHERE e.reporting_year = (SELECT max(reporting_year) FROM chemical)
ORDER BY polymer_works DESC
