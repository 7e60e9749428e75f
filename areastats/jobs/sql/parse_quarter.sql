SELECT file_id, line_no, periodo,
       CASE WHEN regexp_full_match(substr(periodo, 1, 4), '[0-9]{4}') THEN CAST(substr(periodo, 1, 4) AS INTEGER) END AS "Year",
       CASE substr(periodo, 5) WHEN 'QI' THEN 1 WHEN 'QII' THEN 2 WHEN 'QIII' THEN 3 WHEN 'QIV' THEN 4 END::INTEGER AS Quarter
FROM hpi_rows
