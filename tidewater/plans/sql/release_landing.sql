-- Cleaned air rows of every release version, with validity flags, the
-- rejected versions, and the landing rows of the accepted versions.
air AS (
  SELECT release_version,
    NULLIF(regexp_replace(FacilityInspireId, '^{ws}+|{ws}+$', '', 'g'), '') AS facility_id,
    NULLIF(regexp_replace(reportingYear, '^{ws}+|{ws}+$', '', 'g'), '') AS year_text,
    NULLIF(regexp_replace(Pollutant, '^{ws}+|{ws}+$', '', 'g'), '') AS pollutant,
    NULLIF(regexp_replace(countryName, '^{ws}+|{ws}+$', '', 'g'), '') AS country_name,
    NULLIF(regexp_replace(EPRTR_SectorCode, '^{ws}+|{ws}+$', '', 'g'), '') AS sector_code,
    NULLIF(regexp_replace(EPRTR_SectorName, '^{ws}+|{ws}+$', '', 'g'), '') AS sector_name,
    NULLIF(regexp_replace(EPRTRAnnexIMainActivity, '^{ws}+|{ws}+$', '', 'g'), '') AS annex_activity,
    NULLIF(regexp_replace(Releases, '^{ws}+|{ws}+$', '', 'g'), '') AS kg_text,
    NULLIF(regexp_replace(confidentialityReason, '^{ws}+|{ws}+$', '', 'g'), '') AS confidentiality_reason
  FROM air_release_rows WHERE TargetRelease = 'AIR'
),
cleaned AS (
  SELECT release_version, facility_id,
    CASE WHEN regexp_matches(year_text, '^[+-]?[0-9]+$') THEN TRY_CAST(year_text AS INTEGER) END AS reporting_year,
    pollutant, country_name, sector_code, sector_name, annex_activity,
    CASE WHEN regexp_matches(kg_text, '{num}') THEN TRY_CAST(kg_text AS DOUBLE) END AS releases_kg,
    confidentiality_reason,
    (kg_text IS NULL OR regexp_matches(kg_text, '{num}')) AS ok_number,
    kg_text, year_text
  FROM air
),
valid_rows AS (
  SELECT DISTINCT release_version, facility_id, reporting_year, pollutant, country_name, sector_code,
    sector_name, annex_activity, releases_kg, confidentiality_reason
  FROM cleaned
  WHERE facility_id IS NOT NULL AND reporting_year IS NOT NULL AND pollutant IS NOT NULL AND ok_number
),
key_conflicts AS (
  SELECT release_version, facility_id, reporting_year, pollutant, count(*) AS distinct_rows
  FROM valid_rows GROUP BY ALL HAVING count(*) > 1
),
bad_rows AS (
  SELECT release_version, coalesce(facility_id, '') AS facility_id, coalesce(year_text, '') AS reporting_year,
    coalesce(pollutant, '') AS pollutant, coalesce(kg_text, '') AS releases,
    CASE WHEN facility_id IS NULL OR year_text IS NULL OR pollutant IS NULL THEN 'blank key'
         WHEN NOT regexp_matches(year_text, '^[+-]?[0-9]+$') THEN 'bad year'
         WHEN kg_text IS NOT NULL AND NOT regexp_matches(kg_text, '{num}') THEN 'bad number' END AS problem
  FROM cleaned
),
rejected AS (
  SELECT release_version FROM bad_rows WHERE problem IS NOT NULL
  UNION SELECT release_version FROM key_conflicts
),
landed AS (
  SELECT DISTINCT c.release_version, facility_id, reporting_year, pollutant, country_name, sector_code,
    sector_name, annex_activity, releases_kg, confidentiality_reason
  FROM cleaned c WHERE c.release_version NOT IN (SELECT release_version FROM rejected)
)
