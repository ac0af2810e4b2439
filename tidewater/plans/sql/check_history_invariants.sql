-- needs: release_landing, air_release_history
SELECT facility_id, reporting_year, pollutant, 'two current rows' AS problem
FROM history WHERE valid_to_version IS NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT facility_id, reporting_year, pollutant, 'empty or reversed range'
FROM history WHERE valid_to_version IS NOT NULL AND valid_to_version <= valid_from_version
