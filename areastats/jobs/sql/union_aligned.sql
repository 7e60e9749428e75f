SELECT file_id, line_no, tipo_de_dato, periodo, total FROM cpi_rows
UNION ALL
SELECT file_id, line_no, tipo_de_dato, periodo, total FROM rent_rows
