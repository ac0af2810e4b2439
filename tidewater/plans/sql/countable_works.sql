-- needs: works_current
SELECT * FROM countable
