WITH t AS (
  SELECT CASE WHEN regexp_full_match(periodo, '[0-9]{4}M[0-9]{2}') THEN CAST(substr(periodo, 1, 4) AS INTEGER) END AS "Year",
         CASE WHEN regexp_full_match(periodo, '[0-9]{4}M[0-9]{2}') AND CAST(substr(periodo, 6, 2) AS INTEGER) BETWEEN 1 AND 12
              THEN CAST(substr(periodo, 6, 2) AS INTEGER) END AS Month,
         'CPI_2015_base_Class_' || regexp_replace(regexp_replace(strip_accents(CASE WHEN trim(clases) = 'Índice general' THEN 'General' ELSE trim(clases) END), '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS col, CASE WHEN regexp_full_match(replace(replace(total, '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(replace(replace(total, '.', ''), ',', '.') AS DOUBLE) END AS v
  FROM cpi_rows WHERE tipo_de_dato = 'Índice')
PIVOT (SELECT 'ES' AS Country_code, * FROM t) ON col USING min(v) GROUP BY Country_code, "Year", Month
