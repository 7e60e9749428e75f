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
detail AS (
  SELECT Data_Referencia AS "Date", Codi_Districte AS District_code, Codi_Barri AS Neighborhood_code,
         SEXE AS Sex, EDAT_1 AS Age, CASE WHEN regexp_full_match(Valor, '[ \t\n\r\f]*[+-]?[0-9]+[ \t\n\r\f]*') THEN TRY_CAST(regexp_replace(Valor, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g') AS BIGINT) END AS NumberOfPeople
  FROM records)
SELECT "Date", District_code, Neighborhood_code, Sex, Age, NumberOfPeople FROM detail
UNION ALL
SELECT "Date", District_code, NULL, Sex, Age, CAST(sum(NumberOfPeople) AS BIGINT)
FROM detail GROUP BY "Date", District_code, Sex, Age
UNION ALL
SELECT "Date", NULL, NULL, Sex, NULL, CAST(sum(NumberOfPeople) AS BIGINT)
FROM detail GROUP BY "Date", Sex
