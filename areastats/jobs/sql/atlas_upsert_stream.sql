WITH t AS (
  SELECT *, replace(replace(total, '.', ''), ',', '.') AS s FROM atlas_rows)
SELECT file_id, municipalities, distritos, secciones, indicator, sex, age_ranges, nationality, periodo,
       min(CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(s AS DOUBLE) END) AS value
FROM t
GROUP BY file_id, municipalities, distritos, secciones, indicator, sex, age_ranges, nationality, periodo
