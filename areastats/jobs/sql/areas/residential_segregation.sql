-- Reads the stored census.
WITH rows AS (
  SELECT Municipality_code, "Year", Population_Nationality_Foreign AS f, Population_Nationality_Spanish AS s FROM population_census
  WHERE level = 'Sections' AND Population_Nationality_Foreign IS NOT NULL AND Population_Nationality_Spanish IS NOT NULL),
towns AS (SELECT Municipality_code, "Year", count(*) AS sections, CAST(sum(f) AS BIGINT) AS "foreign", CAST(sum(s) AS BIGINT) AS spanish FROM rows GROUP BY ALL)
SELECT Municipality_code, "Year", sections, "foreign", spanish,
       CASE WHEN "foreign" <> 0 AND spanish <> 0 THEN sum(abs(f / "foreign" - s / spanish)) / 2 END AS dissimilarity,
       CASE WHEN "foreign" <> 0 THEN sum(CASE WHEN f + s = 0 THEN 0 ELSE f / "foreign" * f / (f + s) END) END AS isolation
FROM rows JOIN towns USING (Municipality_code, "Year") GROUP BY Municipality_code, "Year", sections, "foreign", spanish
