PIVOT (
  SELECT file_id, coalesce(seccion_censal, secciones, municipios, provincias, total_nacional) AS area,
         trim(concat_ws(' ~ ', 'Population',
              'Sex:' || nullif(sexo, 'Total'), 'Age:' || nullif(edad, 'Total'), 'Nationality:' || nullif(nacionalidad, 'Total'),
              'Place of birth:' || nullif(lugar_nacimiento, 'Total'), 'Detailed place of birth:' || nullif(relacion_nacimiento, 'Total'))) AS label,
         CASE WHEN regexp_full_match(replace(replace(total, '.', ''), ',', ''), '[+-]?[0-9]+')
              THEN TRY_CAST(replace(replace(total, '.', ''), ',', '') AS BIGINT) END AS total
  FROM census_rows
) ON label USING min(total) GROUP BY file_id, area
