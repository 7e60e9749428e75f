WITH rent AS (
  SELECT DISTINCT file_id, total_nacional, distritos, tipo_de_dato, periodo, total FROM rent_rows
  WHERE tipo_de_dato = 'Índice' AND distritos IS NOT NULL),
districts AS (
  SELECT nullif(substr(distritos, 1, 5), '') AS Municipality_code, nullif(substr(distritos, 6, 2), '') AS District_code,
         TRY_CAST(periodo AS INTEGER) AS "Year", min(CASE WHEN regexp_full_match(replace(replace(total, '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(replace(replace(total, '.', ''), ',', '.') AS DOUBLE) END) AS Household_rental_index
  FROM rent GROUP BY 1, 2, 3),
rental AS (
  SELECT 'Districts' AS level, 'ES' AS Country_code, substr(Municipality_code, 1, 2) AS Province_code,
         Municipality_code, District_code, "Year", Household_rental_index FROM districts
  UNION ALL
  SELECT 'Municipality', 'ES', substr(Municipality_code, 1, 2), Municipality_code, NULL, "Year", avg(Household_rental_index)
  FROM districts WHERE Municipality_code IS NOT NULL GROUP BY Municipality_code, "Year"),
general AS (
  SELECT CASE WHEN regexp_full_match(periodo, '[0-9]{4}M[0-9]{2}') THEN CAST(substr(periodo, 1, 4) AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(periodo, '[0-9]{4}M[0-9]{2}') AND CAST(substr(periodo, 6, 2) AS INTEGER) BETWEEN 1 AND 12
              THEN CAST(substr(periodo, 6, 2) AS INTEGER) END AS m,
         min(CASE WHEN regexp_full_match(replace(replace(total, '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(replace(replace(total, '.', ''), ',', '.') AS DOUBLE) END) AS g
  FROM cpi_rows WHERE tipo_de_dato = 'Índice' AND trim(clases) = 'Índice general' GROUP BY 1, 2),
yearly AS (SELECT y, avg(g) AS cpi_mean FROM general GROUP BY y)
SELECT r.Municipality_code, r."Year", r.Household_rental_index AS rent_index, c.cpi_mean,
       r.Household_rental_index * 100 / c.cpi_mean AS real_index
FROM rental r JOIN yearly c ON r."Year" = c.y
WHERE r.level = 'Municipality'
