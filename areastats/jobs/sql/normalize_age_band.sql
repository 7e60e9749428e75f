SELECT file_id, line_no, edad,
       replace(replace(replace(replace(replace(edad, 'De ', ''), ' años', ''), ' a ', '-'), ' y más', ''), '100', '>99') AS Age
FROM census_rows
