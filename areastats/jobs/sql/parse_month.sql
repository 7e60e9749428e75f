SELECT file_id, line_no, periodo,
       CASE WHEN regexp_full_match(periodo, '[0-9]{4}M[0-9]{2}') THEN CAST(substr(periodo, 1, 4) AS INTEGER) END AS "Year",
       CASE WHEN regexp_full_match(periodo, '[0-9]{4}M[0-9]{2}') AND CAST(substr(periodo, 6, 2) AS INTEGER) BETWEEN 1 AND 12
            THEN CAST(substr(periodo, 6, 2) AS INTEGER) END AS Month
FROM cpi_rows
