WITH s AS (
  SELECT DISTINCT file_id, total_nacional, provincias, municipios, secciones, seccion_censal, sexo, edad, nacionalidad,
         lugar_nacimiento, relacion_nacimiento, total
  FROM census_rows WHERE regexp_full_match(coalesce(secciones, seccion_censal), '[0-9]{10}')),
d AS (
  SELECT file_id, substr(l, 1, 5) AS Municipality_code, substr(l, 6, 2) AS District_code, substr(l, 8, 3) AS Section_code,
         sexo, edad, nacionalidad, lugar_nacimiento, relacion_nacimiento, CASE WHEN regexp_full_match(replace(replace(total, '.', ''), ',', ''), '[+-]?[0-9]+') THEN TRY_CAST(replace(replace(total, '.', ''), ',', '') AS BIGINT) END AS Population
  FROM (SELECT *, coalesce(secciones, seccion_censal) AS l FROM s))
SELECT * FROM d
UNION ALL
SELECT file_id, Municipality_code, District_code, NULL, sexo, edad, nacionalidad, lugar_nacimiento, relacion_nacimiento,
       CAST(coalesce(sum(Population), 0) AS BIGINT)
FROM d GROUP BY file_id, Municipality_code, District_code, sexo, edad, nacionalidad, lugar_nacimiento, relacion_nacimiento
