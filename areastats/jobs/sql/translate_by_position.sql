WITH o AS (
  SELECT clases, row_number() OVER (ORDER BY file_id, line_no) AS rn FROM cpi_rows WHERE clases IS NOT NULL),
f AS (SELECT clases, min(rn) AS first FROM o GROUP BY clases),
p AS (SELECT clases, CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) AS position FROM f)
SELECT clases, position, CASE WHEN position < 101 THEN 'Class ' || position ELSE clases END AS label FROM p
