-- Reads the stored atlas.
WITH sections AS (
  SELECT Province_code, Municipality_code, "Year", min(Renta_neta_media_por_persona) AS y, min(Poblacion) AS p FROM income_atlas
  WHERE level = 'Sections' GROUP BY Province_code, Municipality_code, District_code, Section_code, "Year"
  HAVING min(Renta_neta_media_por_persona) > 0 AND min(Poblacion) > 0),
provinces AS (SELECT Province_code, "Year", count(*) AS sections, sum(p) AS population, sum(p * y) / sum(p) AS m FROM sections GROUP BY ALL),
towns AS (SELECT Province_code, Municipality_code, "Year", sum(p) AS p, sum(p * y) / sum(p) AS y FROM sections GROUP BY ALL),
whole AS (SELECT Province_code, "Year", sum(p / population * y / m * ln(y / m)) AS t FROM sections JOIN provinces USING (Province_code, "Year") GROUP BY ALL),
parts AS (SELECT Province_code, "Year", sum(p / population * y / m * ln(y / m)) AS b FROM towns JOIN provinces USING (Province_code, "Year") GROUP BY ALL)
SELECT Province_code, "Year", sections, population, m AS mean_income, greatest(t, 0) AS theil, greatest(b, 0) AS between_municipalities, greatest(t - b, 0) AS within_municipalities
FROM provinces JOIN whole USING (Province_code, "Year") JOIN parts USING (Province_code, "Year")
