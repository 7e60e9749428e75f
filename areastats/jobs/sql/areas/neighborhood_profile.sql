-- Reads the stored atlas and the section directory.
WITH places AS (
  SELECT DISTINCT printf('%02d', TRY_CAST(codi_districte AS BIGINT)) AS District_code, printf('%03d', TRY_CAST(codi_seccio_censal AS BIGINT)) AS Section_code,
         CASE WHEN TRY_CAST(codi_barri AS BIGINT) IS NOT NULL THEN printf('%02d', TRY_CAST(codi_barri AS BIGINT)) END AS Neighborhood_code
  FROM section_directory),
rows AS (
  SELECT Neighborhood_code, "Year", Poblacion AS w, Renta_neta_media_por_persona AS income,
         Porcentaje_de_poblacion_Nationality_Total_Age_over_64 AS old, Porcentaje_de_poblacion_Nationality_Foreign AS foreigners
  FROM income_atlas JOIN places USING (District_code, Section_code) WHERE level = 'Sections' AND Municipality_code = '08990')
SELECT Neighborhood_code, "Year", count(*) AS sections, sum(w) AS population,
       sum(income * w) / nullif(sum(w) FILTER (income IS NOT NULL), 0) AS net_income_per_person,
       sum(old * w) / nullif(sum(w) FILTER (old IS NOT NULL), 0) AS pct_over_64,
       sum(foreigners * w) / nullif(sum(w) FILTER (foreigners IS NOT NULL), 0) AS pct_foreign
FROM rows GROUP BY ALL
