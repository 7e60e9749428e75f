WITH r AS (
  SELECT response_id, fetched_at, CAST(json_extract(body, '$.result.results') AS JSON[]) AS ds FROM catalog_responses),
d AS (SELECT response_id, fetched_at, unnest(range(len(ds))) AS p, ds FROM r),
first AS (
  SELECT ds[p + 1] AS j FROM d WHERE (ds[p + 1]->'title_translated'->>'en') = 'Population by sex and age'
  ORDER BY fetched_at, response_id, p LIMIT 1),
res AS (SELECT unnest(CAST(j->'resources' AS JSON[])) AS x FROM first),
resources AS (SELECT DISTINCT (x->>'id') AS resource_id FROM res),
latest AS (
  SELECT resource_id, page_no, arg_max(body, fetched_at) AS body
  FROM datastore_pages WHERE resource_id IN (SELECT resource_id FROM resources) GROUP BY resource_id, page_no),
recs AS (SELECT unnest(CAST(json_extract(body, '$.result.records') AS JSON[])) AS r FROM latest),
records AS (
  SELECT r->>'Data_Referencia' AS Data_Referencia, r->>'Codi_Districte' AS Codi_Districte, r->>'Codi_Barri' AS Codi_Barri,
         r->>'SEXE' AS SEXE, r->>'EDAT_1' AS EDAT_1, r->>'Valor' AS Valor FROM recs),
typed AS (
  SELECT CASE WHEN (CASE WHEN regexp_full_match(Codi_Districte, '[ 	

]*[+-]?[0-9]+[ 	

]*') THEN TRY_CAST(regexp_replace(Codi_Districte, '^[ 	

]+|[ 	

]+$', '', 'g') AS BIGINT) END) IS NOT NULL THEN printf('%02d', CASE WHEN regexp_full_match(Codi_Districte, '[ 	

]*[+-]?[0-9]+[ 	

]*') THEN TRY_CAST(regexp_replace(Codi_Districte, '^[ 	

]+|[ 	

]+$', '', 'g') AS BIGINT) END) END AS District_code, CASE WHEN (CASE WHEN regexp_full_match(Codi_Barri, '[ 	

]*[+-]?[0-9]+[ 	

]*') THEN TRY_CAST(regexp_replace(Codi_Barri, '^[ 	

]+|[ 	

]+$', '', 'g') AS BIGINT) END) IS NOT NULL THEN printf('%02d', CASE WHEN regexp_full_match(Codi_Barri, '[ 	

]*[+-]?[0-9]+[ 	

]*') THEN TRY_CAST(regexp_replace(Codi_Barri, '^[ 	

]+|[ 	

]+$', '', 'g') AS BIGINT) END) END AS Neighborhood_code,
         coalesce(trim(s.desc_valor_en), r.SEXE) AS Sex, coalesce(trim(a.desc_valor_en), r.EDAT_1) AS Age,
         CASE WHEN regexp_full_match(Data_Referencia, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN timezone('UTC', timezone('Europe/Madrid', try_strptime(Data_Referencia, '%Y-%m-%dT%H:%M:%S'))) END AS DateStart,
         CASE WHEN regexp_full_match(Valor, '[ 	

]*[+-]?[0-9]+[ 	

]*') THEN TRY_CAST(regexp_replace(Valor, '^[ 	

]+|[ 	

]+$', '', 'g') AS BIGINT) END AS NumberOfPeople
  FROM records r
  LEFT JOIN register_dimensions s ON s.desc_dimensio = 'SEXE' AND s.codi_dimensio = r.SEXE
  LEFT JOIN register_dimensions a ON a.desc_dimensio = 'EDAT_1' AND a.codi_dimensio = r.EDAT_1)
SELECT District_code, Neighborhood_code, Sex, Age, DateStart, NumberOfPeople FROM typed
UNION ALL
SELECT District_code, NULL, Sex, Age, DateStart, CAST(sum(NumberOfPeople) AS BIGINT)
FROM typed GROUP BY DateStart, District_code, Sex, Age
