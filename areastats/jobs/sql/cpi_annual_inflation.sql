WITH g AS (
  SELECT CASE WHEN regexp_full_match(periodo, '[0-9]{4}M[0-9]{2}') THEN CAST(substr(periodo, 1, 4) AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(periodo, '[0-9]{4}M[0-9]{2}') AND CAST(substr(periodo, 6, 2) AS INTEGER) BETWEEN 1 AND 12
              THEN CAST(substr(periodo, 6, 2) AS INTEGER) END AS m,
         CASE WHEN regexp_full_match(replace(replace(total, '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN CAST(replace(replace(total, '.', ''), ',', '.') AS DOUBLE) END AS v
  FROM cpi_rows WHERE tipo_de_dato = 'Índice' AND trim(clases) = 'Índice general'),
monthly AS (SELECT y, m, min(v) AS general FROM g WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY y, m)
SELECT a.y AS "Year", a.m AS Month, a.general, b.general AS previous,
       CASE WHEN b.general <> 0 THEN (a.general / b.general - 1) * 100 END AS annual_change_pct
FROM monthly a LEFT JOIN monthly b ON b.y = a.y - 1 AND b.m = a.m
