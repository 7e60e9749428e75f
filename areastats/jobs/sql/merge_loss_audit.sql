-- Areas that some files of a group have and others lack, with each lacking file.
WITH atlas AS (
  SELECT 'atlas' AS source, e.group_pos, file_id, nullif(substr(municipalities, 1, 5), '') AS Municipality_code,
         nullif(substr(distritos, 6, 2), '') AS District_code, nullif(substr(secciones, 8, 3), '') AS Section_code,
         TRY_CAST(periodo AS INTEGER) AS "Year"
  FROM atlas_rows JOIN export_files e USING (file_id)),
located AS (
  SELECT e.group_pos, file_id, regexp_extract(coalesce(nullif(secciones, ''), nullif(municipios, ''), nullif(provincias, ''),
         nullif(total_nacional, ''), nullif(seccion_censal, '')), '^[0-9]+') AS digits
  FROM census_rows JOIN export_files e USING (file_id)),
census AS (
  SELECT 'census' AS source, group_pos, file_id, CASE WHEN length(digits) >= 10 OR length(digits) BETWEEN 5 AND 6 THEN substr(digits, 1, 5) END AS Municipality_code,
         CASE WHEN length(digits) >= 7 THEN substr(digits, 6, 2) END AS District_code,
         CASE WHEN length(digits) >= 10 THEN substr(digits, 8, 3) END AS Section_code, CAST(2021 + group_pos AS INTEGER) AS "Year"
  FROM located),
present AS (SELECT * FROM atlas UNION SELECT * FROM census),
files AS (SELECT DISTINCT source, group_pos, file_id FROM present),
areas AS (SELECT DISTINCT source, group_pos, Municipality_code, District_code, Section_code, "Year" FROM present WHERE Municipality_code IS NOT NULL)
SELECT source, f.file_id, a.Municipality_code, a.District_code, a.Section_code, a."Year"
FROM areas a JOIN files f USING (source, group_pos)
WHERE NOT EXISTS (
  SELECT 1 FROM present p
  WHERE p.source = a.source AND p.file_id = f.file_id AND p.Municipality_code = a.Municipality_code AND p."Year" IS NOT DISTINCT FROM a."Year"
    AND p.District_code IS NOT DISTINCT FROM a.District_code AND p.Section_code IS NOT DISTINCT FROM a.Section_code)
