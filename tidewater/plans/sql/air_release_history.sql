-- SCD2 history of the landed versions as runs of consecutive versions with
-- equal tracked values (NULL equals NULL); a run ends where the key is
-- absent from the next version or its values change.
vidx AS (SELECT release_version AS v, row_number() OVER (ORDER BY release_version) AS i
         FROM (SELECT DISTINCT release_version FROM landed)),
indexed AS (SELECT l.*, x.i FROM landed l JOIN vidx x ON l.release_version = x.v),
marked AS (
  SELECT *, CASE WHEN lag(i) OVER w = i - 1
      AND lag(country_name) OVER w IS NOT DISTINCT FROM country_name
      AND lag(sector_code) OVER w IS NOT DISTINCT FROM sector_code
      AND lag(sector_name) OVER w IS NOT DISTINCT FROM sector_name
      AND lag(annex_activity) OVER w IS NOT DISTINCT FROM annex_activity
      AND lag(releases_kg) OVER w IS NOT DISTINCT FROM releases_kg
      AND lag(confidentiality_reason) OVER w IS NOT DISTINCT FROM confidentiality_reason
    THEN 0 ELSE 1 END AS new_run
  FROM indexed WINDOW w AS (PARTITION BY facility_id, reporting_year, pollutant ORDER BY i)
),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY facility_id, reporting_year, pollutant ORDER BY i
                               ROWS UNBOUNDED PRECEDING) AS run_id
  FROM marked
),
spans AS (
  SELECT facility_id, reporting_year, pollutant, run_id,
    first(country_name ORDER BY i) AS country_name, first(sector_code ORDER BY i) AS sector_code,
    first(sector_name ORDER BY i) AS sector_name, first(annex_activity ORDER BY i) AS annex_activity,
    first(releases_kg ORDER BY i) AS releases_kg,
    first(confidentiality_reason ORDER BY i) AS confidentiality_reason,
    min(i) AS first_i, max(i) AS last_i
  FROM runs GROUP BY facility_id, reporting_year, pollutant, run_id
),
history AS (
  SELECT s.facility_id, s.reporting_year, s.pollutant, s.country_name, s.sector_code, s.sector_name,
    s.annex_activity, s.releases_kg, s.confidentiality_reason,
    CAST(f.v AS INTEGER) AS valid_from_version, CAST(t.v AS INTEGER) AS valid_to_version
  FROM spans s JOIN vidx f ON f.i = s.first_i LEFT JOIN vidx t ON t.i = s.last_i + 1
),
staged AS (
  SELECT h.facility_id, h.reporting_year, h.pollutant, c.country_code, h.country_name, h.sector_code,
    h.annex_activity, h.releases_kg, h.releases_kg / 1000.0 AS releases_tonnes, h.confidentiality_reason,
    coalesce(h.sector_code = '4', false) AS is_chemical_industry,
    coalesce(h.annex_activity = '4(a)(viii)', false) AS is_polymer_production, h.valid_from_version
  FROM history h LEFT JOIN country_codes c ON c.country_name = h.country_name
  WHERE h.valid_to_version IS NULL
),
chemical AS (
  SELECT country_code, CAST(reporting_year AS BIGINT) AS reporting_year,
    count(DISTINCT facility_id) AS chemical_facilities,
    count(DISTINCT CASE WHEN is_polymer_production THEN facility_id END) AS polymer_facilities,
    sum(CASE WHEN pollutant = 'Carbon dioxide (CO2)' THEN releases_tonnes END) AS chemical_co2_tonnes,
    sum(CASE WHEN is_polymer_production AND pollutant = 'Carbon dioxide (CO2)' THEN releases_tonnes END) AS polymer_co2_tonnes,
    sum(CASE WHEN is_polymer_production AND pollutant = 'Non-methane volatile organic compounds (NMVOC)' THEN releases_tonnes END) AS polymer_nmvoc_tonnes,
    count(*) FILTER (WHERE releases_kg IS NULL) AS confidential_values
  FROM staged WHERE is_chemical_industry GROUP BY 1, 2
)
