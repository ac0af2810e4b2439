-- The works table after the snapshot load (2000-01-01, 2026-09-23] and every
-- feed day, with each day's merge folded in closed form: per id the first
-- element (stored row, else the earliest day) stays when its date is NULL,
-- otherwise the earliest element with the greatest non-NULL date wins.
snap_vals AS (
  SELECT *,
    list_filter(list_transform(flatten(list_transform(
      list_filter(authorships, lambda a: a.institutions IS NOT NULL), lambda a: a.institutions)),
      lambda i: i.id), lambda v: v IS NOT NULL) AS _ids,
    list_filter(list_transform(flatten(list_transform(
      list_filter(authorships, lambda a: a.institutions IS NOT NULL), lambda a: a.institutions)),
      lambda i: i.country_code), lambda v: v IS NOT NULL) AS _ccs
  FROM work_snapshot
),
snap_flat AS (
  SELECT id, doi, title, publication_date, publication_year, type, language, is_retracted,
    coalesce(is_xpac, false) AS is_xpac, primary_topic.id AS topic_id,
    primary_topic.display_name AS topic_name, CAST(primary_topic.score AS DOUBLE) AS topic_score,
    list_transform(sustainable_development_goals, lambda g: g.id) AS sdg_ids,
    open_access.is_oa AS is_oa, open_access.oa_status AS oa_status, cited_by_count, fwci,
    list_filter(_ids, lambda x, i: list_position(_ids, x) = i) AS institution_ids,
    list_filter(_ccs, lambda x, i: list_position(_ccs, x) = i) AS country_codes,
    created_date, updated_date, 'snapshot' AS source,
    coalesce(primary_topic.subfield.id = 'subfields/2507', false) AS in_scope, partition_date
  FROM snap_vals
),
snap_loaded AS (
  SELECT * EXCLUDE (in_scope, partition_date) FROM snap_flat
  WHERE partition_date > '2000-01-01' AND partition_date <= '2026-09-23' AND in_scope
    AND id NOT IN (SELECT work_id FROM deleted_works WHERE deleted_date > '2000-01-01')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST, {tiebreak}) = 1
),
feed_vals AS (
  SELECT fetch_date, record,
    list_filter(json_extract_string(record, '$.authorships[*].institutions[*].id'),
                lambda v: v IS NOT NULL AND v <> '') AS _ids,
    list_filter(json_extract_string(record, '$.authorships[*].institutions[*].country_code'),
                lambda v: v IS NOT NULL AND v <> '') AS _ccs
  FROM api_records
),
landed_feed AS (
  SELECT fetch_date, json_extract_string(record, '$.id') AS id,
    json_extract_string(record, '$.doi') AS doi, json_extract_string(record, '$.title') AS title,
    json_extract_string(record, '$.publication_date') AS publication_date,
    CAST(json_extract_string(record, '$.publication_year') AS INTEGER) AS publication_year,
    json_extract_string(record, '$.type') AS type, json_extract_string(record, '$.language') AS language,
    CAST(json_extract_string(record, '$.is_retracted') AS BOOLEAN) AS is_retracted,
    CAST(json_extract_string(record, '$.is_xpac') AS BOOLEAN) AS is_xpac,
    json_extract_string(record, '$.primary_topic.id') AS topic_id,
    json_extract_string(record, '$.primary_topic.display_name') AS topic_name,
    CAST(json_extract_string(record, '$.primary_topic.score') AS DOUBLE) AS topic_score,
    coalesce(json_extract_string(record, '$.sustainable_development_goals[*].id'), []) AS sdg_ids,
    CAST(json_extract_string(record, '$.open_access.is_oa') AS BOOLEAN) AS is_oa,
    json_extract_string(record, '$.open_access.oa_status') AS oa_status,
    CAST(json_extract_string(record, '$.cited_by_count') AS INTEGER) AS cited_by_count,
    CAST(json_extract_string(record, '$.fwci') AS DOUBLE) AS fwci,
    coalesce(list_filter(_ids, lambda x, i: list_position(_ids, x) = i), []) AS institution_ids,
    coalesce(list_filter(_ccs, lambda x, i: list_position(_ccs, x) = i), []) AS country_codes,
    strftime(CAST(json_extract_string(record, '$.created_date') AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%f') AS created_date,
    strftime(CAST(json_extract_string(record, '$.updated_date') AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%f') AS updated_date
  FROM feed_vals
),
typed_feed AS (
  SELECT fetch_date, id, doi, title, CAST(publication_date AS DATE) AS publication_date, publication_year,
    type, language, is_retracted, coalesce(is_xpac, false) AS is_xpac, topic_id, topic_name, topic_score,
    sdg_ids, is_oa, oa_status, cited_by_count, fwci, institution_ids, country_codes,
    CAST(created_date AS TIMESTAMP) AS created_date, CAST(updated_date AS TIMESTAMP) AS updated_date,
    'api' AS source, true AS in_scope
  FROM landed_feed
),
feed_latest AS (
  SELECT * EXCLUDE (in_scope) FROM typed_feed
  QUALIFY row_number() OVER (PARTITION BY fetch_date, id ORDER BY updated_date DESC NULLS LAST, {tiebreak}) = 1
),
fold_elems AS (
  SELECT *, '0' AS _pos FROM snap_loaded
  UNION ALL BY NAME
  SELECT * EXCLUDE (fetch_date), fetch_date AS _pos FROM feed_latest
),
fold_marked AS (
  SELECT *, first_value(updated_date IS NULL) OVER (PARTITION BY id ORDER BY _pos) AS _first_null
  FROM fold_elems
),
works AS (
  SELECT id, doi, title, publication_date, publication_year, type, language, is_retracted, is_xpac,
    topic_id, topic_name, topic_score, sdg_ids, is_oa, oa_status, cited_by_count, fwci,
    institution_ids, country_codes, created_date, updated_date, source
  FROM fold_marked
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY CASE WHEN _first_null THEN _pos END ASC NULLS LAST,
    CASE WHEN NOT _first_null THEN updated_date END DESC NULLS LAST, _pos ASC) = 1
),
staged_works AS (
  SELECT id AS work_id, doi, title, publication_date, publication_year, type AS work_type, language,
    coalesce(is_retracted, false) AS is_retracted, coalesce(is_xpac, false) AS is_xpac,
    topic_id, topic_name, topic_score, coalesce(is_oa, false) AS is_open_access, oa_status,
    coalesce(cited_by_count, 0) AS cited_by_count, fwci, sdg_ids,
    coalesce(len(sdg_ids), 0) > 0 AS has_sdg, country_codes, institution_ids,
    coalesce(publication_date > DATE '2026-10-06', false) AS is_future_dated,
    coalesce(publication_year > 2026, false) AS is_beyond_current_year, updated_date, source
  FROM works
),
countable AS (
  SELECT work_id, publication_year, topic_id, topic_name, is_open_access, has_sdg, cited_by_count, fwci,
    country_codes
  FROM staged_works
  WHERE NOT is_retracted AND NOT is_xpac AND NOT is_beyond_current_year AND publication_year IS NOT NULL
),
wcountries AS (
  SELECT work_id, unnest(country_codes) AS country_code, publication_year, is_open_access, has_sdg,
    cited_by_count, fwci
  FROM countable
),
by_country_year AS (
  SELECT country_code, CAST(publication_year AS BIGINT) AS publication_year, count(*) AS works,
    count(*) FILTER (WHERE is_open_access) AS open_access_works,
    CAST((2 * count(*) FILTER (WHERE is_open_access) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS open_access_share,
    count(*) FILTER (WHERE has_sdg) AS sdg_tagged_works,
    CAST((2 * count(*) FILTER (WHERE has_sdg) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS sdg_tagged_share,
    CAST(sum(cited_by_count) AS BIGINT) AS citations,
    CASE WHEN count(fwci) > 0 THEN
      CAST(sign(sum(CAST(round(fwci * 1e12) AS HUGEINT)))
           * ((2 * abs(sum(CAST(round(fwci * 1e12) AS HUGEINT))) + count(fwci) * 100000000)
              // (2 * count(fwci) * 100000000)) AS DOUBLE) / 10000 END AS mean_fwci
  FROM wcountries GROUP BY 1, 2
),
trend_counts AS (
  SELECT topic_id, max(topic_name) AS topic_name, CAST(publication_year AS BIGINT) AS publication_year,
    count(*) AS works
  FROM countable WHERE topic_id IS NOT NULL GROUP BY topic_id, publication_year
),
trends AS (
  SELECT topic_id, topic_name, publication_year, works,
    CAST((2 * works * 10000 + sum(works) OVER (PARTITION BY publication_year))
         // (2 * sum(works) OVER (PARTITION BY publication_year)) AS DOUBLE) / 10000 AS share_of_year
  FROM trend_counts
)
