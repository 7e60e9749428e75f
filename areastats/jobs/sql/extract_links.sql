WITH pages AS (
  SELECT page_id, url, regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>', ' ', 'g') AS visible FROM index_pages),
hrefs AS (
  SELECT page_id, url, list_transform(regexp_extract_all(visible, '(?is)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|''[^'']*'')', 1), lambda v: replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(v[2:-2], '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#x22;', '"'), '&apos;', ''''), '&#39;', ''''), '&#x27;', ''''), '&#38;', '&'), '&#x26;', '&'), '&amp;', '&')) AS hrefs FROM pages),
m AS (SELECT page_id, list_filter(hrefs, lambda h: regexp_matches(h, 'capsel')) AS l FROM hrefs),
p AS (SELECT page_id, l, unnest(range(len(l))) AS pos FROM m)
SELECT page_id, CAST(pos AS INTEGER) AS pos, l[pos + 1] AS href FROM p
