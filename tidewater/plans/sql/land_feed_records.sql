-- needs: works_current
SELECT * FROM landed_feed
