SELECT file_id, line_no,
       nullif(substr(municipalities, 1, 2), '') AS Province_code,
       nullif(substr(municipalities, 1, 5), '') AS Municipality_code,
       nullif(substr(municipalities, 7), '') AS Municipality_name,
       nullif(substr(distritos, 6, 2), '') AS District_code,
       nullif(substr(secciones, 8, 3), '') AS Section_code
FROM atlas_rows
