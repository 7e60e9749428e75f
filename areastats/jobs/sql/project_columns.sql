SELECT file_id, line_no, 'ES' AS Country_code, 'CPI 2015 base' AS Value_name,
       clases AS Class, periodo AS Period, total AS Value
FROM cpi_rows
