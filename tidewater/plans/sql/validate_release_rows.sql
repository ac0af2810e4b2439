-- needs: release_landing
SELECT release_version, facility_id, reporting_year, pollutant, releases, problem
FROM bad_rows WHERE problem IS NOT NULL
