-- The five district names with the highest mean noise reading (query E, relational form).
SELECT q.nom, CAST(AVG(m.valeur) AS DOUBLE) AS moyenne_bruit_db
FROM quartier q
JOIN arret_quartier aq ON aq.id_quartier = q.id_quartier
JOIN arret a ON a.id_arret = aq.id_arret
JOIN (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) c ON c.id_arret = a.id_arret AND c.type_capteur = 'Bruit'
JOIN (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m ON m.id_capteur = c.id_capteur
GROUP BY q.nom
ORDER BY moyenne_bruit_db DESC NULLS LAST, q.nom ASC NULLS FIRST
LIMIT 5
