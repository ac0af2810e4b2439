SELECT dataset, name, first_year, last_year, version FROM (
  SELECT dataset, name,
    CAST(regexp_extract(name, '{release}', 1) AS INTEGER) AS first_year,
    CAST(regexp_extract(name, '{release}', 2) AS INTEGER) AS last_year,
    CAST(regexp_extract(name, '{release}', 3) AS INTEGER) AS version,
    row_number() OVER (PARTITION BY dataset ORDER BY CAST(regexp_extract(name, '{release}', 3) AS INTEGER) DESC,
      CAST(regexp_extract(name, '{release}', 4) AS INTEGER) DESC, name DESC) AS rn
  FROM release_folders WHERE regexp_full_match(name, '{release}'))
WHERE rn = 1
