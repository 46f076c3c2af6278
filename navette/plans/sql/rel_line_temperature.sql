-- Mean temperature reading per line name (query J, relational form).
SELECT l.nom_ligne, CAST(AVG(tc.valeur) AS DOUBLE) AS moyenne_temperature
FROM ligne l JOIN (SELECT a.id_ligne, m.valeur
  FROM arret a
  JOIN (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) c ON c.id_arret = a.id_arret AND c.type_capteur = 'Temperature'
  JOIN (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m ON m.id_capteur = c.id_capteur) tc ON tc.id_ligne = l.id_ligne
GROUP BY l.nom_ligne
ORDER BY moyenne_temperature DESC
