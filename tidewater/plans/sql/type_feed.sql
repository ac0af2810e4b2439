-- needs: works_current
SELECT * FROM typed_feed
