WITH p AS (
  SELECT tipo_de_dato, nullif(substr(distritos, 1, 5), '') AS m, nullif(substr(distritos, 6, 2), '') AS d,
         TRY_CAST(periodo AS INTEGER) AS y,
         CASE WHEN regexp_full_match(replace(replace(total, '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN CAST(replace(replace(total, '.', ''), ',', '.') AS DOUBLE) END AS v
  FROM rent_rows WHERE distritos IS NOT NULL AND tipo_de_dato IN ('Índice', 'Variación anual')),
w AS (
  SELECT m, d, y, min(v) FILTER (WHERE tipo_de_dato = 'Índice') AS rent_index,
         min(v) FILTER (WHERE tipo_de_dato = 'Variación anual') AS reported_change,
         count(*) FILTER (WHERE tipo_de_dato = 'Índice') AS n_index
  FROM p GROUP BY m, d, y),
c AS (SELECT * FROM w WHERE n_index > 0)
SELECT a.m AS Municipality_code, a.d AS District_code, a.y AS "Year", a.rent_index, b.rent_index AS previous_index,
       CASE WHEN b.rent_index <> 0 THEN (a.rent_index / b.rent_index - 1) * 100 END AS computed_change,
       a.reported_change,
       CASE WHEN b.rent_index <> 0 THEN (a.rent_index / b.rent_index - 1) * 100 END - a.reported_change AS difference
FROM c a LEFT JOIN c b ON b.m = a.m AND b.d = a.d AND b.y = a.y - 1
