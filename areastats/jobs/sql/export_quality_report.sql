WITH per_table AS (
  SELECT file_id, sum(n) AS rows, count(*) AS distinct_rows,
         sum(CASE WHEN total IS NULL OR total IN ('', '.', '..') THEN n ELSE 0 END) AS missing,
         sum(CASE WHEN NOT (total IS NULL OR total IN ('', '.', '..')) AND NOT regexp_matches(total, '^-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?$') THEN n ELSE 0 END) AS malformed
  FROM (SELECT * EXCLUDE (line_no), count(*) AS n FROM atlas_rows GROUP BY ALL) GROUP BY file_id
  UNION ALL
  SELECT file_id, sum(n) AS rows, count(*) AS distinct_rows,
         sum(CASE WHEN total IS NULL OR total IN ('', '.', '..') THEN n ELSE 0 END) AS missing,
         sum(CASE WHEN NOT (total IS NULL OR total IN ('', '.', '..')) AND NOT regexp_matches(total, '^-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?$') THEN n ELSE 0 END) AS malformed
  FROM (SELECT * EXCLUDE (line_no), count(*) AS n FROM census_rows GROUP BY ALL) GROUP BY file_id
  UNION ALL
  SELECT file_id, sum(n) AS rows, count(*) AS distinct_rows,
         sum(CASE WHEN total IS NULL OR total IN ('', '.', '..') THEN n ELSE 0 END) AS missing,
         sum(CASE WHEN NOT (total IS NULL OR total IN ('', '.', '..')) AND NOT regexp_matches(total, '^-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?$') THEN n ELSE 0 END) AS malformed
  FROM (SELECT * EXCLUDE (line_no), count(*) AS n FROM rent_rows GROUP BY ALL) GROUP BY file_id
  UNION ALL
  SELECT file_id, sum(n) AS rows, count(*) AS distinct_rows,
         sum(CASE WHEN total IS NULL OR total IN ('', '.', '..') THEN n ELSE 0 END) AS missing,
         sum(CASE WHEN NOT (total IS NULL OR total IN ('', '.', '..')) AND NOT regexp_matches(total, '^-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?$') THEN n ELSE 0 END) AS malformed
  FROM (SELECT * EXCLUDE (line_no), count(*) AS n FROM hpi_rows GROUP BY ALL) GROUP BY file_id
  UNION ALL
  SELECT file_id, sum(n) AS rows, count(*) AS distinct_rows,
         sum(CASE WHEN total IS NULL OR total IN ('', '.', '..') THEN n ELSE 0 END) AS missing,
         sum(CASE WHEN NOT (total IS NULL OR total IN ('', '.', '..')) AND NOT regexp_matches(total, '^-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?$') THEN n ELSE 0 END) AS malformed
  FROM (SELECT * EXCLUDE (line_no), count(*) AS n FROM cpi_rows GROUP BY ALL) GROUP BY file_id),
per_file AS (SELECT file_id, sum(rows) AS rows, sum(distinct_rows) AS distinct_rows, sum(missing) AS missing, sum(malformed) AS malformed
             FROM per_table GROUP BY file_id)
SELECT p.file_id, e.source, CAST(p.rows AS BIGINT) AS rows, CAST(p.rows - p.distinct_rows AS BIGINT) AS exact_repeats,
       CAST(p.missing AS BIGINT) AS missing, CAST(p.malformed AS BIGINT) AS malformed
FROM per_file p LEFT JOIN (SELECT DISTINCT ON (file_id) file_id, source FROM export_files) e USING (file_id)
