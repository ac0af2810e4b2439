-- needs: works_current
SELECT * FROM trends
