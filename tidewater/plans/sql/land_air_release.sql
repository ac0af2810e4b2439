-- needs: release_landing
SELECT * FROM landed
