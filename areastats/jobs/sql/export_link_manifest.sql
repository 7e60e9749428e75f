WITH pages AS (
  SELECT page_id, url, regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>', ' ', 'g') AS visible FROM index_pages),
hrefs AS (
  SELECT page_id, url, list_transform(regexp_extract_all(visible, '(?is)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|''[^'']*'')', 1), lambda v: replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(v[2:-2], '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#x22;', '"'), '&apos;', ''''), '&#39;', ''''), '&#x27;', ''''), '&#38;', '&'), '&#x26;', '&'), '&amp;', '&')) AS hrefs FROM pages),
m AS (SELECT page_id, list_filter(hrefs, lambda h: regexp_matches(h, 'Export')) AS l FROM hrefs),
p AS (SELECT page_id, pos AS link_pos, l[pos + 1] AS href FROM (SELECT page_id, l, unnest(range(len(l))) AS pos FROM m)),
x AS (SELECT page_id, link_pos, nullif(regexp_extract(href, '(t|tpx)=(\w+)&L', 1), '') AS param,
             nullif(regexp_extract(href, '(t|tpx)=(\w+)&L', 2), '') AS table_id FROM p),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY page_id ORDER BY link_pos) - 1 AS INTEGER) AS pos FROM x WHERE table_id IS NOT NULL)
SELECT page_id, pos, param, table_id,
       'https://stats.example.org/files/' || param || '/es/csv_bd/' || table_id || '.csv?nocab=1' AS url
FROM k
