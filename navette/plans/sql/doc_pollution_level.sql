-- Mean reading and pollution band per CO2 sensor document with readings (query M, document form).
WITH per_sensor AS (
  SELECT s.id_capteur,
         CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN s.latitude END AS latitude,
         CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN s.longitude END AS longitude,
         CAST(AVG(m.valeur) AS DOUBLE) AS moyenne_co2
  FROM (SELECT DISTINCT ON (id_capteur) * FROM (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) WHERE id_capteur IS NOT NULL
   ORDER BY id_capteur, id_arret NULLS FIRST, type_capteur NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) s JOIN (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m ON m.id_capteur = s.id_capteur
  WHERE s.type_capteur = 'CO2'
  GROUP BY s.id_capteur, s.latitude, s.longitude
)
SELECT id_capteur, latitude, longitude, moyenne_co2, CASE WHEN moyenne_co2 > 800 THEN 'Élevé' WHEN moyenne_co2 > 450 THEN 'Moyen' ELSE 'Faible' END AS niveau_pollution
FROM per_sensor
ORDER BY moyenne_co2 DESC
