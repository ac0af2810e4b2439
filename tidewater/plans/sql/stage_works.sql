-- needs: works_current
SELECT * FROM staged_works
