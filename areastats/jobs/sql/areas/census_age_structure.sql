-- Reads the stored census by its age columns; a sum with a suppressed count is null.
WITH ages AS (
  SELECT Municipality_code, "Year", list_value(*COLUMNS('^Population_Age_[0-9]+_[0-9]+$')) AS bands, Population_Age_over_99 AS oldest,
         list_value(*COLUMNS('^Population_Age_(65|[7-9][05])_[0-9]+$')) AS old
  FROM population_census WHERE level = 'Municipality'),
sums AS (
  SELECT Municipality_code, "Year",
         CASE WHEN len(list_filter(bands, lambda x: x IS NULL)) = 0 THEN CAST(list_sum(bands) + oldest AS BIGINT) END AS population,
         CASE WHEN len(list_filter(old, lambda x: x IS NULL)) = 0 THEN CAST(list_sum(old) + oldest AS BIGINT) END AS population_65_and_over
  FROM ages)
SELECT *, 100.0 * population_65_and_over / nullif(population, 0) AS pct_65_and_over FROM sums
