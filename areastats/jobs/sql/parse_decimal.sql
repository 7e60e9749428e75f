WITH t AS (SELECT file_id, line_no, total, replace(replace(total, '.', ''), ',', '.') AS s FROM atlas_rows)
SELECT file_id, line_no, total,
       CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(s AS DOUBLE) END AS value
FROM t
