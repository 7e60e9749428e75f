WITH latest AS (
  SELECT resource_id, page_no, arg_max(body, fetched_at) AS body FROM datastore_pages GROUP BY resource_id, page_no),
recs AS (
  SELECT resource_id, page_no, unnest(CAST(json_extract(body, '$.result.records') AS JSON[])) AS r FROM latest),
per_page AS (
  SELECT l.resource_id, l.page_no,
         coalesce(len(CAST(json_extract(l.body, '$.result.records') AS JSON[])), 0) AS records,
         (SELECT sum(CASE WHEN regexp_full_match(r->>'Valor', '[ 	
]*[+-]?[0-9]+[ 	
]*') THEN TRY_CAST(regexp_replace(r->>'Valor', '^[ 	
]+|[ 	
]+$', '', 'g') AS BIGINT) END) FROM recs WHERE recs.resource_id = l.resource_id AND recs.page_no = l.page_no) AS people
  FROM latest l)
SELECT resource_id, count(*) AS pages, CAST(sum(records) AS BIGINT) AS records, CAST(sum(people) AS BIGINT) AS people
FROM per_page GROUP BY resource_id
