-- needs: release_landing, air_release_history
SELECT CAST(v.v AS INTEGER) AS release_version,
  (SELECT count(*) FROM landed l WHERE l.release_version = v.v) AS release_rows,
  (SELECT count(*) FROM history h WHERE h.valid_from_version <= v.v
     AND (h.valid_to_version IS NULL OR h.valid_to_version > v.v)) AS current_rows,
  (SELECT count(*) FROM landed l WHERE l.release_version = v.v)
   = (SELECT count(*) FROM history h WHERE h.valid_from_version <= v.v
        AND (h.valid_to_version IS NULL OR h.valid_to_version > v.v)) AS passed
FROM vidx v
