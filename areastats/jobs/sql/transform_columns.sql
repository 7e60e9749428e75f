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
SELECT resource_id, _id, CASE WHEN regexp_full_match(Data_Referencia, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
     THEN timezone('UTC', timezone('Europe/Madrid', try_strptime(Data_Referencia, '%Y-%m-%dT%H:%M:%S'))) END AS Data_Referencia,
       CASE WHEN (CASE WHEN regexp_full_match(Codi_Districte, '[ \t\n\r\f]*[+-]?[0-9]+[ \t\n\r\f]*') THEN TRY_CAST(regexp_replace(Codi_Districte, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g') AS BIGINT) END) IS NOT NULL THEN printf('%02d', CASE WHEN regexp_full_match(Codi_Districte, '[ \t\n\r\f]*[+-]?[0-9]+[ \t\n\r\f]*') THEN TRY_CAST(regexp_replace(Codi_Districte, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g') AS BIGINT) END) END AS Codi_Districte, CASE WHEN (CASE WHEN regexp_full_match(Codi_Barri, '[ \t\n\r\f]*[+-]?[0-9]+[ \t\n\r\f]*') THEN TRY_CAST(regexp_replace(Codi_Barri, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g') AS BIGINT) END) IS NOT NULL THEN printf('%02d', CASE WHEN regexp_full_match(Codi_Barri, '[ \t\n\r\f]*[+-]?[0-9]+[ \t\n\r\f]*') THEN TRY_CAST(regexp_replace(Codi_Barri, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g') AS BIGINT) END) END AS Codi_Barri,
       SEXE, EDAT_1, CASE WHEN regexp_full_match(Valor, '[ \t\n\r\f]*[+-]?[0-9]+[ \t\n\r\f]*') THEN TRY_CAST(regexp_replace(Valor, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g') AS BIGINT) END AS Valor
FROM records
