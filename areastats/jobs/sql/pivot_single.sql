WITH t AS (
  SELECT communities, periodo, index_type, CASE WHEN regexp_full_match(replace(replace(total, '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(replace(replace(total, '.', ''), ',', '.') AS DOUBLE) END AS v FROM hpi_rows WHERE indices_and_rates = 'Index')
SELECT communities, periodo,
       min(v) FILTER (WHERE index_type = 'General') AS General,
       min(v) FILTER (WHERE index_type = 'New dwelling') AS New_dwelling,
       min(v) FILTER (WHERE index_type = 'Second-hand dwelling') AS Second_hand_dwelling
FROM t GROUP BY communities, periodo
