-- Top five district names by mean noise over their stops' sensors (query E, document form).
WITH links AS (
  SELECT DISTINCT q.id_quartier, q.nom, aq.id_arret
  FROM (SELECT DISTINCT ON (id_quartier) * FROM quartier WHERE id_quartier IS NOT NULL
   ORDER BY id_quartier, nom NULLS FIRST, geojson NULLS FIRST) q JOIN arret_quartier aq ON aq.id_quartier = q.id_quartier
  WHERE aq.id_arret IS NOT NULL
), noise AS (
  SELECT s.id_capteur, s.id_arret FROM (SELECT DISTINCT ON (id_capteur) * FROM (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) WHERE id_capteur IS NOT NULL
   ORDER BY id_capteur, id_arret NULLS FIRST, type_capteur NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) s
  WHERE s.type_capteur = 'Bruit' AND s.id_arret IN (SELECT id_arret FROM arret)
)
SELECT k.nom, CAST(AVG(m.valeur) AS DOUBLE) AS moyenne_bruit_db
FROM links k
JOIN noise n ON n.id_arret = k.id_arret
JOIN (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m ON m.id_capteur = n.id_capteur
GROUP BY k.nom
ORDER BY moyenne_bruit_db DESC NULLS LAST, k.nom ASC NULLS FIRST
LIMIT 5
