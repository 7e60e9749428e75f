SELECT CASE
         WHEN nullif(distritos, '') IS NULL AND nullif(secciones, '') IS NULL THEN 'Municipality'
         WHEN nullif(distritos, '') IS NOT NULL AND nullif(secciones, '') IS NULL THEN 'Districts'
         WHEN nullif(distritos, '') IS NOT NULL AND nullif(secciones, '') IS NOT NULL THEN 'Sections'
       END AS level, *
FROM atlas_rows
WHERE NOT (nullif(secciones, '') IS NOT NULL AND nullif(distritos, '') IS NULL)
