-- needs: release_landing, air_release_history
SELECT facility_id, reporting_year, pollutant, country_name, sector_code, sector_name, annex_activity,
  releases_kg, confidentiality_reason
FROM history WHERE valid_to_version IS NULL AND sector_code = '4'
ORDER BY facility_id, reporting_year, pollutant
