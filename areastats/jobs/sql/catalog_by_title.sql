WITH r AS (
  SELECT response_id, fetched_at, CAST(json_extract(body, '$.result.results') AS JSON[]) AS ds FROM catalog_responses),
d AS (
  SELECT response_id, fetched_at, unnest(range(len(ds))) AS p, ds FROM r),
datasets AS (
  SELECT response_id, fetched_at, CAST(p AS INTEGER) AS dataset_pos, ds[p + 1]->>'id' AS dataset_id,
         ds[p + 1]->'title_translated'->>'en' AS title,
         CAST(ds[p + 1]->'resources' AS JSON[]) AS res
  FROM d),
resources AS (
  SELECT response_id, fetched_at, dataset_pos, dataset_id, title,
         CAST(unnest(CASE WHEN coalesce(len(res), 0) = 0 THEN [NULL] ELSE range(len(res)) END) AS INTEGER) AS resource_pos, res
  FROM datasets),
flat AS (
  SELECT response_id, fetched_at, dataset_pos, dataset_id, title, resource_pos,
         res[resource_pos + 1]->>'id' AS resource_id, res[resource_pos + 1]->>'format' AS format,
         res[resource_pos + 1]->>'name' AS name
  FROM resources),
first AS (
  SELECT response_id, dataset_pos FROM datasets WHERE title = 'Population by sex and age'
  ORDER BY fetched_at, response_id, dataset_pos LIMIT 1)
SELECT f.dataset_id, f.resource_pos, f.resource_id
FROM flat f JOIN first USING (response_id, dataset_pos)
WHERE f.resource_pos IS NOT NULL
