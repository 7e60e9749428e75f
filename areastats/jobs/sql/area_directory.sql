WITH labelled AS (
  SELECT 'atlas' AS source, coalesce(secciones, distritos, municipalities) AS label, TRY_CAST(periodo AS INTEGER) AS y,
         nullif(trim(substr(municipalities, 7)), '') AS name FROM atlas_rows
  UNION ALL
  SELECT 'census', coalesce(secciones, municipios, provincias, total_nacional, seccion_censal), 2021 + group_pos, NULL
  FROM census_rows JOIN export_files USING (file_id)
  UNION ALL
  SELECT 'rent', distritos, TRY_CAST(periodo AS INTEGER), NULL FROM rent_rows),
digits AS (SELECT *, regexp_extract(label, '^[0-9]*') AS d FROM labelled),
coded AS (
  SELECT source, y, name, substr(d, 1, 5) AS m, CASE WHEN length(d) >= 7 THEN substr(d, 6, 2) END AS di,
         CASE WHEN length(d) >= 10 THEN substr(d, 8, 3) END AS s
  FROM digits WHERE length(d) >= 5),
names AS (
  SELECT m, name FROM coded WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m ORDER BY y DESC NULLS LAST, name) = 1),
areas AS (
  SELECT 'Municipality' AS level, m, NULL AS di, NULL AS s, source, y FROM coded
  UNION ALL SELECT 'Districts', m, di, NULL, source, y FROM coded WHERE di IS NOT NULL
  UNION ALL SELECT 'Sections', m, di, s, source, y FROM coded WHERE s IS NOT NULL)
SELECT level, m AS Municipality_code, di AS District_code, s AS Section_code, any_value(names.name) AS Municipality_name,
       min(y) AS first_year, max(y) AS last_year,
       count(DISTINCT y) FILTER (source = 'atlas') AS atlas_years,
       count(DISTINCT y) FILTER (source = 'census') AS census_years,
       count(DISTINCT y) FILTER (source = 'rent') AS rent_years
FROM areas LEFT JOIN names USING (m) GROUP BY level, m, di, s
