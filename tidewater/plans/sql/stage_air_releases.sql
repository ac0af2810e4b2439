-- needs: release_landing, air_release_history
SELECT * FROM staged
