WITH af AS (SELECT a.*, e.group_pos, e.file_pos FROM atlas_rows a JOIN export_files e USING (file_id)),
ac AS (
  SELECT group_pos, file_pos, nullif(substr(municipalities, 7), '') AS Municipality_name,
         nullif(substr(municipalities, 1, 5), '') AS Municipality_code, nullif(substr(distritos, 6, 2), '') AS District_code,
         nullif(substr(secciones, 8, 3), '') AS Section_code, TRY_CAST(periodo AS INTEGER) AS "Year",
         regexp_replace(regexp_replace(replace(replace(strip_accents(trim(concat_ws(' ~ ', CASE indicator WHEN 'Tamaño medio del hogar' THEN 'Average size of households' WHEN 'Fuente de ingreso: otras prestaciones' THEN 'Source:Other benefits ~ Average per person gross income' WHEN 'Fuente de ingreso: otros ingresos' THEN 'Source:Other incomes ~ Average per person gross income' WHEN 'Fuente de ingreso: pensiones' THEN 'Source:Pension ~ Average per person gross income' WHEN 'Fuente de ingreso: prestaciones por desempleo' THEN 'Source:Unemployment benefits ~ Average per person gross income' WHEN 'Fuente de ingreso: salario' THEN 'Source:Salary ~ Average per person gross income' WHEN 'Porcentaje de hogares unipersonales' THEN 'Percentage of single-person households' ELSE indicator END, CASE WHEN sex <> 'Total' THEN 'Sex:' || sex END, 'Nationality:' || CASE nationality WHEN 'Extranjera' THEN 'Foreign' ELSE nationality END, 'Age:' || CASE age_ranges WHEN 'Less than 18 years' THEN '<18' WHEN 'From 18 to 64 years old' THEN '18-64' WHEN '65 and over' THEN '>64' ELSE age_ranges END))), '>', 'over_'), '<', 'under_'), '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS label, CASE WHEN regexp_full_match(replace(replace(total, '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(replace(replace(total, '.', ''), ',', '.') AS DOUBLE) END AS value
  FROM af),
a_owners AS (SELECT group_pos, label, min(file_pos) AS owner FROM ac GROUP BY group_pos, label),
a_files AS (SELECT group_pos, count(DISTINCT file_pos) AS n FROM ac GROUP BY group_pos),
a_present AS (
  SELECT ac.group_pos, Municipality_name, Municipality_code, District_code, Section_code, "Year"
  FROM ac JOIN a_files USING (group_pos)
  GROUP BY ac.group_pos, Municipality_name, Municipality_code, District_code, Section_code, "Year", n
  HAVING count(DISTINCT file_pos) = n),
a_income AS (
  SELECT p.Municipality_code, p.District_code, p.Section_code, p."Year",
         CASE WHEN p.District_code IS NOT NULL AND p.Section_code IS NOT NULL THEN 'Sections'
              WHEN p.District_code IS NOT NULL THEN 'Districts'
              WHEN p.Section_code IS NULL THEN 'Municipality' END AS level,
         (SELECT min(value) FROM ac JOIN a_owners o ON o.group_pos = ac.group_pos AND o.label = ac.label AND o.owner = ac.file_pos
          WHERE ac.label = 'Renta_neta_media_por_persona' AND ac.group_pos = p.group_pos
            AND ac.Municipality_name IS NOT DISTINCT FROM p.Municipality_name
            AND ac.Municipality_code IS NOT DISTINCT FROM p.Municipality_code
            AND ac.District_code IS NOT DISTINCT FROM p.District_code
            AND ac.Section_code IS NOT DISTINCT FROM p.Section_code
            AND ac."Year" IS NOT DISTINCT FROM p."Year") AS net_income
  FROM a_present p),
cf AS (SELECT r.*, e.group_pos, e.file_pos FROM census_rows r JOIN export_files e USING (file_id)),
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
both_ AS (
  SELECT i.Municipality_code, i."Year", i.net_income, c.Population
  FROM a_income i JOIN census c
    ON i.Municipality_code = c.Municipality_code AND i.District_code = c.District_code
   AND i.Section_code = c.Section_code AND i."Year" = c."Year"
  WHERE i.level = 'Sections' AND c.level = 'Sections' AND i.net_income IS NOT NULL AND c.Population IS NOT NULL)
SELECT Municipality_code, "Year", count(*) AS sections, CAST(sum(Population) AS BIGINT) AS population,
       CASE WHEN sum(Population) <> 0 THEN sum(net_income * Population) / sum(Population) END AS weighted_income
FROM both_ GROUP BY Municipality_code, "Year"
