SELECT * FROM cpi_rows WHERE tipo_de_dato = 'Índice'
