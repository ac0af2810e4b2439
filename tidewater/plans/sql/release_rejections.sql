-- needs: release_landing
SELECT DISTINCT release_version, problem AS reason FROM bad_rows WHERE problem IS NOT NULL
UNION
SELECT DISTINCT release_version, 'conflicting key' FROM key_conflicts
