SELECT * FROM rent_rows
UNION ALL BY NAME SELECT * FROM hpi_rows
UNION ALL BY NAME SELECT * FROM cpi_rows
