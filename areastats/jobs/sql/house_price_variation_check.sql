WITH p AS (
  SELECT nullif(substr(communities, 1, 2), '') AS c,
         CASE WHEN regexp_full_match(substr(periodo, 1, 4), '[0-9]{4}') THEN CAST(substr(periodo, 1, 4) AS INTEGER) END AS y,
         CAST(CASE substr(periodo, 5) WHEN 'QI' THEN 1 WHEN 'QII' THEN 2 WHEN 'QIII' THEN 3 WHEN 'QIV' THEN 4 END AS INTEGER) AS q,
         indices_and_rates AS k, CASE WHEN regexp_full_match(replace(replace(total, '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(replace(replace(total, '.', ''), ',', '.') AS DOUBLE) END AS v
  FROM hpi_rows WHERE index_type = 'General' AND indices_and_rates IN ('Index', 'Annual variation')),
w AS (
  SELECT c, y, q, min(v) FILTER (WHERE k = 'Index') AS idx, min(v) FILTER (WHERE k = 'Annual variation') AS rep,
         count(*) FILTER (WHERE k = 'Index') AS n
  FROM p GROUP BY c, y, q),
cur AS (SELECT * FROM w WHERE n > 0)
SELECT a.c AS Autonomous_community_code, a.y AS "Year", a.q AS Quarter, a.idx AS "index", b.idx AS previous_index,
       CASE WHEN b.idx <> 0 THEN (a.idx / b.idx - 1) * 100 END AS computed_change, a.rep AS reported_change,
       CASE WHEN b.idx <> 0 THEN (a.idx / b.idx - 1) * 100 END - a.rep AS difference
FROM cur a LEFT JOIN cur b ON a.c IS NOT DISTINCT FROM b.c AND b.y = a.y - 1 AND b.q = a.q
