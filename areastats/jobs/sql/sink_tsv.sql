SELECT CAST(file_id AS VARCHAR) AS file_id, CAST(line_no AS VARCHAR) AS line_no,
       nullif(total_nacional, '') AS total_nacional, nullif(provincias, '') AS provincias, nullif(municipios, '') AS municipios,
       nullif(secciones, '') AS secciones, nullif(seccion_censal, '') AS seccion_censal, nullif(sexo, '') AS sexo,
       nullif(edad, '') AS edad, nullif(nacionalidad, '') AS nacionalidad, nullif(lugar_nacimiento, '') AS lugar_nacimiento,
       nullif(relacion_nacimiento, '') AS relacion_nacimiento, nullif(total, '') AS total
FROM census_rows
