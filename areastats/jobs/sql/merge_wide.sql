WITH v AS (
  SELECT tipo_de_dato, nullif(substr(distritos, 1, 5), '') AS m, nullif(substr(distritos, 6, 2), '') AS d,
         TRY_CAST(periodo AS INTEGER) AS y, CASE WHEN regexp_full_match(replace(replace(total, '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(replace(replace(total, '.', ''), ',', '.') AS DOUBLE) END AS value FROM rent_rows),
a AS (SELECT m, d, y, min(value) AS v FROM v WHERE tipo_de_dato = 'Índice' GROUP BY m, d, y),
b AS (SELECT m, d, y, min(value) AS v FROM v WHERE tipo_de_dato = 'Variación anual' GROUP BY m, d, y)
SELECT a.m AS Municipality_code, a.d AS District_code, a.y AS "Year", 'ES' AS Country_code, a.v AS "index", b.v AS annual_variation
FROM a JOIN b ON a.m IS NOT DISTINCT FROM b.m AND a.d IS NOT DISTINCT FROM b.d AND a.y IS NOT DISTINCT FROM b.y
