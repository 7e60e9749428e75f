WITH directory AS (
  SELECT codi_districte AS District_code, codi_seccio_censal AS Section_code, nom_districte AS District_name,
         geometria_etrs89 AS Geometry_ETRS89, geometria_wgs84 AS Geometry_WGS84, nom_barri AS Neighborhood_name,
         codi_aeb AS AEB_code, codi_barri AS Neighborhood_code
  FROM section_directory),
facts AS (
  SELECT DISTINCT nullif(substr(distritos, 6, 2), '') AS District_code, nullif(substr(secciones, 8, 3), '') AS Section_code,
         TRY_CAST(periodo AS INTEGER) AS "Year"
  FROM atlas_rows WHERE starts_with(municipalities, '08990') AND distritos <> '' AND secciones <> '')
SELECT f.District_code, f.Section_code, f."Year", d.District_name, d.Geometry_ETRS89, d.Geometry_WGS84,
       d.Neighborhood_name, d.AEB_code, d.Neighborhood_code
FROM facts f JOIN directory d ON f.District_code = d.District_code AND f.Section_code = d.Section_code
