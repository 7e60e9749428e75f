WITH latest AS (
  SELECT resource_id, page_no, arg_max(body, fetched_at) AS body
  FROM datastore_pages GROUP BY resource_id, page_no),
recs AS (
  SELECT resource_id, page_no, unnest(CAST(json_extract(body, '$.result.records') AS JSON[])) AS r FROM latest),
records AS (
  SELECT resource_id, page_no, CAST(r->>'_id' AS BIGINT) AS _id, r->>'Data_Referencia' AS Data_Referencia,
         r->>'Codi_Districte' AS Codi_Districte, r->>'Nom_Districte' AS Nom_Districte,
         r->>'Codi_Barri' AS Codi_Barri, r->>'Nom_Barri' AS Nom_Barri,
         r->>'SEXE' AS SEXE, r->>'EDAT_1' AS EDAT_1, r->>'Valor' AS Valor
  FROM recs),
typed AS (
  SELECT CASE WHEN regexp_full_match(Data_Referencia, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN timezone('UTC', timezone('Europe/Madrid', try_strptime(Data_Referencia, '%Y-%m-%dT%H:%M:%S'))) END AS DateStart,
         CASE WHEN (CASE WHEN regexp_full_match(Codi_Districte, '[ 	
]*[+-]?[0-9]+[ 	
]*') THEN TRY_CAST(regexp_replace(Codi_Districte, '^[ 	
]+|[ 	
]+$', '', 'g') AS BIGINT) END) IS NOT NULL THEN printf('%02d', CASE WHEN regexp_full_match(Codi_Districte, '[ 	
]*[+-]?[0-9]+[ 	
]*') THEN TRY_CAST(regexp_replace(Codi_Districte, '^[ 	
]+|[ 	
]+$', '', 'g') AS BIGINT) END) END AS District_code,
         coalesce(trim(s.desc_valor_en), r.SEXE) AS Sex,
         CASE WHEN regexp_full_match(r.EDAT_1, '[ 	
]*[+-]?[0-9]+[ 	
]*') THEN TRY_CAST(regexp_replace(r.EDAT_1, '^[ 	
]+|[ 	
]+$', '', 'g') AS BIGINT) END AS age, CASE WHEN regexp_full_match(Valor, '[ 	
]*[+-]?[0-9]+[ 	
]*') THEN TRY_CAST(regexp_replace(Valor, '^[ 	
]+|[ 	
]+$', '', 'g') AS BIGINT) END AS n
  FROM records r LEFT JOIN register_dimensions s ON s.desc_dimensio = 'SEXE' AND s.codi_dimensio = r.SEXE)
SELECT DateStart, District_code, Sex,
       CASE WHEN age >= 100 THEN '>99'
            WHEN age >= 0 THEN CAST(CAST(floor(age / 5) * 5 AS INTEGER) AS VARCHAR) || '-' || CAST(CAST(floor(age / 5) * 5 + 4 AS INTEGER) AS VARCHAR) END AS Age_band,
       CAST(sum(n) AS BIGINT) AS NumberOfPeople
FROM typed GROUP BY DateStart, District_code, Sex, Age_band
