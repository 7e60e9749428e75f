WITH t AS (SELECT file_id, line_no, total, replace(replace(total, '.', ''), ',', '') AS s FROM census_rows)
SELECT file_id, line_no, total,
       CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS count
FROM t
