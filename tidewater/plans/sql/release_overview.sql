-- needs: release_landing, air_release_history
SELECT max(valid_from_version) AS version, max(reporting_year) AS last_year FROM history
