-- needs: works_current
SELECT * FROM wcountries
