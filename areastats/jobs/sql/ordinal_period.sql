SELECT file_id, group_pos, CAST(2021 + dense_rank() OVER (ORDER BY group_pos) - 1 AS INTEGER) AS "Year"
FROM export_files WHERE source = 'census'
