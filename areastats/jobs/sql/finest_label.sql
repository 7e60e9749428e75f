SELECT file_id, line_no, coalesce(secciones, municipios, provincias, total_nacional) AS Location
FROM census_rows
