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
  FROM recs)
SELECT resource_id, page_no, _id, Data_Referencia, Codi_Districte, Nom_Districte, Codi_Barri, Nom_Barri, SEXE, EDAT_1, Valor
FROM records
