SELECT file_id, line_no,
  CASE sexo WHEN 'Hombre' THEN 'Males' WHEN 'Mujer' THEN 'Females' WHEN 'Ambos sexos' THEN 'Total' ELSE sexo END AS sexo,
  CASE nacionalidad WHEN 'Española' THEN 'Spanish' WHEN 'Extranjera' THEN 'Foreign' ELSE nacionalidad END AS nacionalidad,
  CASE lugar_nacimiento WHEN 'España' THEN 'Spain' WHEN 'Extranjero' THEN 'Foreign country' ELSE lugar_nacimiento END AS lugar_nacimiento,
  CASE relacion_nacimiento
    WHEN 'Mismo municipio' THEN 'Born in the same municipality'
    WHEN 'Distinto municipio de la misma provincia' THEN 'Born in a municipality of the same province'
    WHEN 'Distinta provincia de la misma comunidad' THEN 'Born in a municipality of the same autonomous community'
    WHEN 'Distinta comunidad' THEN 'Born in a municipality of another autonomous community'
    WHEN 'Nacido en el extranjero' THEN 'Born in another country'
    ELSE relacion_nacimiento END AS relacion_nacimiento
FROM census_rows
