WITH t AS (
  SELECT *, replace(replace(total, '.', ''), ',', '.') AS s FROM atlas_rows),
v AS (
  SELECT *, CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(s AS DOUBLE) END AS value FROM t)
SELECT file_id, municipalities, distritos, secciones, indicator, sex, age_ranges, nationality, periodo,
       count(*) AS n_rows, count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM v
GROUP BY file_id, municipalities, distritos, secciones, indicator, sex, age_ranges, nationality, periodo
HAVING count(*) >= 2
