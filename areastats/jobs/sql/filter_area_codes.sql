SELECT file_id, line_no, total_nacional, distritos, tipo_de_dato, periodo, total,
       nullif(substr(distritos, 1, 5), '') AS Municipality_code
FROM rent_rows
WHERE nullif(substr(distritos, 1, 5), '') IN ('08990', '01001')
