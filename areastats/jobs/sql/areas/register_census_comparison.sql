-- Reads the stored census, the register's pages and their dictionary.
WITH latest AS (
  SELECT arg_max(body, fetched_at) AS body FROM datastore_pages GROUP BY resource_id, page_no),
recs AS (SELECT unnest(CAST(json_extract(body, '$.result.records') AS JSON[])) AS r FROM latest),
people AS (
  SELECT try_strptime(r->>'Data_Referencia', '%Y-%m-%dT%H:%M:%S') AS t,
         CASE WHEN TRY_CAST(r->>'Codi_Districte' AS BIGINT) IS NOT NULL THEN printf('%02d', TRY_CAST(r->>'Codi_Districte' AS BIGINT)) END AS d,
         coalesce(trim(desc_valor_en), r->>'SEXE') AS label, TRY_CAST(r->>'EDAT_1' AS INTEGER) AS age,
         CASE WHEN regexp_full_match(r->>'Valor', '[+-]?[0-9]+') THEN TRY_CAST(r->>'Valor' AS BIGINT) END AS n
  FROM recs LEFT JOIN register_dimensions ON desc_dimensio = 'SEXE' AND codi_dimensio = r->>'SEXE'),
register AS (
  SELECT t, d, CASE label WHEN 'Female' THEN 'Females' WHEN 'Male' THEN 'Males' ELSE label END AS sex,
         CASE WHEN age >= 100 THEN '>99' WHEN age >= 0 THEN (age // 5 * 5) || '-' || (age // 5 * 5 + 4) END AS band, CAST(sum(n) AS BIGINT) AS n
  FROM people GROUP BY ALL),
census AS (
  UNPIVOT (SELECT District_code, "Year", COLUMNS('^Population_Sex_(Fem|M)ales_Age_[0-9a-z_]+$') FROM population_census
           WHERE level = 'Districts' AND Municipality_code = '08990')
  ON COLUMNS(* EXCLUDE (District_code, "Year")) INTO NAME cell VALUE n),
counts AS (
  SELECT District_code, "Year", regexp_extract(cell, 'Sex_([A-Za-z]+)_Age', 1) AS sex, n,
         CASE WHEN cell LIKE '%over_99' THEN '>99' ELSE replace(regexp_extract(cell, 'Age_([0-9_]+)$', 1), '_', '-') END AS band
  FROM census)
SELECT timezone('UTC', timezone('Europe/Madrid', r.t)) AS DateStart, CAST(year(r.t) AS INTEGER) AS "Year", r.d AS District_code, r.sex AS "Sex", r.band AS "Age",
       r.n AS register_population, c.n AS census_population, r.n - c.n AS difference
FROM register r LEFT JOIN counts c ON c.District_code = r.d AND c."Year" = year(r.t) AND c.sex = r.sex AND c.band = r.band
