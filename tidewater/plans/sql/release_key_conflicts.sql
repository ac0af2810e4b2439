-- needs: release_landing
SELECT release_version, facility_id, reporting_year, pollutant, distinct_rows FROM key_conflicts
