WITH d AS (
  SELECT DISTINCT file_id, total_nacional, distritos, tipo_de_dato, periodo, total FROM rent_rows
  WHERE tipo_de_dato = 'Variación anual' AND distritos IS NOT NULL),
v AS (
  SELECT nullif(substr(distritos, 1, 5), '') AS Municipality_code, nullif(substr(distritos, 6, 2), '') AS District_code,
         TRY_CAST(periodo AS INTEGER) AS "Year", CASE WHEN regexp_full_match(replace(replace(total, '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(replace(replace(total, '.', ''), ',', '.') AS DOUBLE) END AS value FROM d)
SELECT Municipality_code, District_code, "Year", value FROM v
UNION ALL
SELECT Municipality_code, NULL, "Year", avg(value) FROM v GROUP BY Municipality_code, "Year"
