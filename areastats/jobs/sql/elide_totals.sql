SELECT file_id, line_no,
       trim(concat_ws(' ~ ', indicator,
            CASE WHEN sex <> 'Total' THEN 'Sex:' || sex END,
            'Nationality:' || nationality, 'Age:' || age_ranges)) AS header
FROM atlas_rows
