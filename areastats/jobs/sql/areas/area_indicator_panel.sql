-- Reads the stored datasets by name.
WITH income AS (SELECT level, Municipality_code, District_code, "Year", min(Renta_neta_media_por_persona) AS v FROM income_atlas GROUP BY ALL),
people AS (SELECT level, Municipality_code, District_code, "Year", min(Population) AS v FROM population_census GROUP BY ALL),
rent AS (SELECT level, Municipality_code, District_code, "Year", min(Household_rental_index) AS v FROM rental_price_index GROUP BY ALL),
keys AS (SELECT * EXCLUDE v FROM income UNION SELECT * EXCLUDE v FROM people UNION SELECT * EXCLUDE v FROM rent)
SELECT k.level, k.Municipality_code, k.District_code, k."Year", i.v AS net_income_per_person, p.v AS population, r.v AS rent_index,
       (SELECT avg(Whole_housing_market) FROM house_price_index h WHERE h.Province_code = substr(k.Municipality_code, 1, 2) AND h."Year" = k."Year") AS house_price_index,
       (SELECT avg(CPI_2015_base_Class_General) FROM consumer_price_index c WHERE c."Year" = k."Year") AS consumer_price_index
FROM keys k
LEFT JOIN income i ON i.level = k.level AND i.Municipality_code = k.Municipality_code AND i.District_code IS NOT DISTINCT FROM k.District_code AND i."Year" = k."Year"
LEFT JOIN people p ON p.level = k.level AND p.Municipality_code = k.Municipality_code AND p.District_code IS NOT DISTINCT FROM k.District_code AND p."Year" = k."Year"
LEFT JOIN rent r ON r.level = k.level AND r.Municipality_code = k.Municipality_code AND r.District_code IS NOT DISTINCT FROM k.District_code AND r."Year" = k."Year"
WHERE k.level IN ('Municipality', 'Districts') AND k."Year" IS NOT NULL
