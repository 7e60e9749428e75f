WITH cf AS (SELECT r.*, e.group_pos, e.file_pos FROM census_rows r JOIN export_files e USING (file_id)),
cc AS (
  SELECT group_pos, file_pos, CAST(2021 + group_pos AS INTEGER) AS "Year",
         coalesce(secciones, municipios, provincias, total_nacional, seccion_censal) AS loc,
         regexp_replace(regexp_replace(replace(replace(strip_accents(trim(concat_ws(' ~ ', 'Population', CASE WHEN (CASE sexo WHEN 'Hombre' THEN 'Males' WHEN 'Mujer' THEN 'Females' WHEN 'Ambos sexos' THEN 'Total' ELSE sexo END) <> 'Total' THEN 'Sex:' || (CASE sexo WHEN 'Hombre' THEN 'Males' WHEN 'Mujer' THEN 'Females' WHEN 'Ambos sexos' THEN 'Total' ELSE sexo END) END, CASE WHEN (replace(replace(replace(replace(replace(edad, 'De ', ''), ' años', ''), ' a ', '-'), ' y más', ''), '100', '>99')) <> 'Total' THEN 'Age:' || (replace(replace(replace(replace(replace(edad, 'De ', ''), ' años', ''), ' a ', '-'), ' y más', ''), '100', '>99')) END, CASE WHEN (CASE nacionalidad WHEN 'Española' THEN 'Spanish' WHEN 'Extranjera' THEN 'Foreign' ELSE nacionalidad END) <> 'Total' THEN 'Nationality:' || (CASE nacionalidad WHEN 'Española' THEN 'Spanish' WHEN 'Extranjera' THEN 'Foreign' ELSE nacionalidad END) END, CASE WHEN (CASE lugar_nacimiento WHEN 'España' THEN 'Spain' WHEN 'Extranjero' THEN 'Foreign country' ELSE lugar_nacimiento END) <> 'Total' THEN 'Place of birth:' || (CASE lugar_nacimiento WHEN 'España' THEN 'Spain' WHEN 'Extranjero' THEN 'Foreign country' ELSE lugar_nacimiento END) END, CASE WHEN (CASE relacion_nacimiento
    WHEN 'Mismo municipio' THEN 'Born in the same municipality'
    WHEN 'Distinto municipio de la misma provincia' THEN 'Born in a municipality of the same province'
    WHEN 'Distinta provincia de la misma comunidad' THEN 'Born in a municipality of the same autonomous community'
    WHEN 'Distinta comunidad' THEN 'Born in a municipality of another autonomous community'
    WHEN 'Nacido en el extranjero' THEN 'Born in another country'
    ELSE relacion_nacimiento END) <> 'Total' THEN 'Detailed place of birth:' || (CASE relacion_nacimiento
    WHEN 'Mismo municipio' THEN 'Born in the same municipality'
    WHEN 'Distinto municipio de la misma provincia' THEN 'Born in a municipality of the same province'
    WHEN 'Distinta provincia de la misma comunidad' THEN 'Born in a municipality of the same autonomous community'
    WHEN 'Distinta comunidad' THEN 'Born in a municipality of another autonomous community'
    WHEN 'Nacido en el extranjero' THEN 'Born in another country'
    ELSE relacion_nacimiento END) END))), '>', 'over_'), '<', 'under_'), '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS label, CASE WHEN regexp_full_match(replace(replace(total, '.', ''), ',', ''), '[+-]?[0-9]+') THEN TRY_CAST(replace(replace(total, '.', ''), ',', '') AS BIGINT) END AS value
  FROM cf),
c_owners AS (SELECT group_pos, label, min(file_pos) AS owner FROM cc GROUP BY group_pos, label),
c_files AS (SELECT group_pos, count(DISTINCT file_pos) AS n FROM cc GROUP BY group_pos),
c_present AS (
  SELECT cc.group_pos, "Year", loc FROM cc JOIN c_files USING (group_pos)
  GROUP BY cc.group_pos, "Year", loc, n HAVING count(DISTINCT file_pos) = n),
c_pop AS (
  SELECT p."Year", p.loc,
         (SELECT min(value) FROM cc JOIN c_owners o ON o.group_pos = cc.group_pos AND o.label = cc.label AND o.owner = cc.file_pos
          WHERE cc.label = 'Population' AND cc.group_pos = p.group_pos AND cc.loc IS NOT DISTINCT FROM p.loc) AS Population,
         coalesce(length(regexp_extract(p.loc, '^[0-9]*')), 0) AS nd
  FROM c_present p),
c_codes AS (
  SELECT "Year", Population,
         CASE WHEN nd >= 1 THEN substr(loc, 1, 2) END AS Province_code,
         CASE WHEN nd >= 3 THEN substr(loc, 1, 5) END AS Municipality_code,
         CASE WHEN nd >= 6 THEN substr(loc, 6, 2) END AS District_code,
         CASE WHEN nd >= 8 THEN substr(loc, 8, 3) END AS Section_code
  FROM c_pop),
census AS (
  SELECT CASE WHEN District_code IS NOT NULL AND Section_code IS NOT NULL THEN 'Sections'
              WHEN District_code IS NOT NULL THEN 'Districts' ELSE 'Municipality' END AS level,
         Province_code, Municipality_code, District_code, Section_code, "Year", Population
  FROM c_codes WHERE Municipality_code IS NOT NULL
  UNION ALL
  SELECT 'Districts', Province_code, Municipality_code, District_code, NULL, "Year", CAST(coalesce(sum(Population), 0) AS BIGINT)
  FROM c_codes WHERE Section_code IS NOT NULL AND Province_code IS NOT NULL AND Municipality_code IS NOT NULL AND District_code IS NOT NULL
  GROUP BY Province_code, Municipality_code, District_code, "Year"),
g AS (
  SELECT Municipality_code, "Year",
         max(CASE WHEN level = 'Municipality' THEN Population END) AS reported,
         count(*) FILTER (WHERE level = 'Municipality') AS munis,
         count(*) FILTER (WHERE level = 'Sections') AS secs,
         sum(CASE WHEN level = 'Sections' THEN coalesce(Population, 0) END) AS s
  FROM census WHERE level IN ('Municipality', 'Sections') GROUP BY Municipality_code, "Year")
SELECT Municipality_code, "Year", CAST(CASE WHEN munis > 0 THEN reported END AS BIGINT) AS reported,
       CAST(CASE WHEN secs > 0 THEN s END AS BIGINT) AS sections_sum,
       CAST(CASE WHEN munis > 0 THEN reported END - CASE WHEN secs > 0 THEN s END AS BIGINT) AS difference
FROM g
