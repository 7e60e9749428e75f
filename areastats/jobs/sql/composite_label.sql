SELECT file_id, line_no,
       trim(concat_ws(' ~ ', 'Population',
            'Sex:' || sexo, 'Age:' || edad, 'Nationality:' || nacionalidad,
            'Place of birth:' || lugar_nacimiento, 'Detailed place of birth:' || relacion_nacimiento)) AS label
FROM census_rows
