WITH l AS (
  SELECT file_id, line_no,
         nullif(substr(coalesce(seccion_censal, secciones, municipios, provincias, total_nacional), 1, 1), '') AS first_char
  FROM census_rows)
SELECT file_id, line_no, first_char, coalesce(first_char IN ('0','1','2','3','4','5','6','7','8','9'), false) AS is_numeric
FROM l
