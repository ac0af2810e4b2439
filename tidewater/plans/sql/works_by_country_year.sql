-- needs: works_current
SELECT * FROM by_country_year
