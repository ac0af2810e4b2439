SELECT 'works' AS source, r.release, m.watermark,
  r.release IS NOT NULL AND (m.watermark IS NULL OR r.release > m.watermark) AS due
FROM (SELECT max(partition_date) AS release FROM work_snapshot) r,
     (SELECT max(watermark) AS watermark FROM table_writes WHERE name = 'works' AND watermark IS NOT NULL) m
UNION ALL
SELECT 'air_releases', CAST(r.v AS VARCHAR), CAST(m.w AS VARCHAR),
  r.v IS NOT NULL AND (m.w IS NULL OR r.v > m.w)
FROM (SELECT max(CAST(regexp_extract(name, '{release}', 3) AS INTEGER)) AS v FROM release_folders
      WHERE dataset = 'industrial_emissions' AND regexp_full_match(name, '{release}')) r,
     (SELECT max(CAST(watermark AS BIGINT)) AS w FROM table_writes WHERE name = 'air_releases' AND watermark IS NOT NULL) m
