WITH v AS (SELECT file_id, line_no, CASE WHEN regexp_full_match(replace(replace(total, '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(replace(replace(total, '.', ''), ',', '.') AS DOUBLE) END AS value FROM rent_rows)
SELECT file_id, line_no, value, rank() OVER (ORDER BY value ASC NULLS LAST) AS rank FROM v
