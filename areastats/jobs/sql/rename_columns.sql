SELECT file_id, line_no, national_total, communities AS Autonomous_community_code,
       index_type AS Housing_market, indices_and_rates, periodo AS Period, total
FROM hpi_rows
