WITH l AS (
  SELECT file_id, line_no, coalesce(seccion_censal, secciones, municipios, provincias, total_nacional) AS Location
  FROM census_rows),
n AS (SELECT *, coalesce(length(regexp_extract(Location, '^[0-9]*')), 0) AS n FROM l)
SELECT file_id, line_no, Location,
       CASE WHEN n >= 1 THEN substr(Location, 1, 2) END AS Province_code,
       CASE WHEN n >= 3 THEN substr(Location, 1, 5) END AS Municipality_code,
       CASE WHEN n >= 6 THEN substr(Location, 6, 2) END AS District_code,
       CASE WHEN n >= 8 THEN substr(Location, 8, 3) END AS Section_code
FROM n
