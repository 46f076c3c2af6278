-- Mean reading and pollution band per CO2 sensor with readings (query M, relational form).
WITH per_sensor AS (
  SELECT c.id_capteur, c.latitude, c.longitude, CAST(AVG(m.valeur) AS DOUBLE) AS moyenne_co2
  FROM (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) c JOIN (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m ON m.id_capteur = c.id_capteur
  WHERE c.type_capteur = 'CO2'
  GROUP BY c.id_capteur, c.latitude, c.longitude
)
SELECT id_capteur, latitude, longitude, moyenne_co2, CASE WHEN moyenne_co2 > 800 THEN 'Élevé' WHEN moyenne_co2 > 450 THEN 'Moyen' ELSE 'Faible' END AS niveau_pollution
FROM per_sensor
ORDER BY moyenne_co2 DESC
