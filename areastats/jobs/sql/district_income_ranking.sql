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
  FROM a_present p)
SELECT Municipality_code, District_code, "Year", net_income, CAST(rank AS INTEGER) AS rank
FROM (SELECT Municipality_code, District_code, "Year", net_income,
             rank() OVER (PARTITION BY Municipality_code, "Year" ORDER BY net_income DESC) AS rank
      FROM a_income WHERE level = 'Districts' AND net_income IS NOT NULL)
WHERE rank <= 3
