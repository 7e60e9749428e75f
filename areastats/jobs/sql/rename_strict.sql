SELECT file_id, line_no, distritos AS District_code, periodo AS "Year", total AS Household_rental_index
FROM rent_rows
