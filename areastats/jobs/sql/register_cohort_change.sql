WITH latest AS (
  SELECT arg_max(body, fetched_at) AS body FROM datastore_pages GROUP BY resource_id, page_no),
recs AS (SELECT unnest(CAST(json_extract(body, '$.result.records') AS JSON[])) AS r FROM latest),
people AS (
  SELECT try_strptime(r->>'Data_Referencia', '%Y-%m-%dT%H:%M:%S') AS t,
         CASE WHEN TRY_CAST(r->>'Codi_Districte' AS BIGINT) IS NOT NULL THEN printf('%02d', TRY_CAST(r->>'Codi_Districte' AS BIGINT)) END AS d,
         coalesce(trim(desc_valor_en), r->>'SEXE') AS sex, TRY_CAST(r->>'EDAT_1' AS INTEGER) AS age,
         CASE WHEN regexp_full_match(r->>'Valor', '[+-]?[0-9]+') THEN TRY_CAST(r->>'Valor' AS BIGINT) END AS n
  FROM recs LEFT JOIN register_dimensions ON desc_dimensio = 'SEXE' AND codi_dimensio = r->>'SEXE'),
cohorts AS (
  SELECT t, d, sex, age, CASE WHEN count(n) = count(*) THEN CAST(sum(n) AS BIGINT) END AS n
  FROM people WHERE t IS NOT NULL AND age BETWEEN 0 AND 100 GROUP BY t, d, sex, age),
paired AS (
  SELECT a.t, a.d, a.sex, a.age, a.n, CASE WHEN a.age = 100 THEN b.n + c.n ELSE b.n END AS before
  FROM cohorts a
  LEFT JOIN cohorts b ON b.t = a.t - INTERVAL 1 YEAR AND b.d IS NOT DISTINCT FROM a.d AND b.sex IS NOT DISTINCT FROM a.sex AND b.age = a.age - 1
  LEFT JOIN cohorts c ON c.t = a.t - INTERVAL 1 YEAR AND c.d IS NOT DISTINCT FROM a.d AND c.sex IS NOT DISTINCT FROM a.sex AND c.age = 100)
SELECT t AS reference_time, d AS District_code, sex AS "Sex", age AS "Age", n AS population, before AS previous,
       n - before AS change, CAST(n AS DOUBLE) / nullif(before, 0) AS ratio
FROM paired
