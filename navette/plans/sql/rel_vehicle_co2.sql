-- Mean CO2 reading at the stops of each vehicle's line (query D, relational form).
WITH co2 AS (SELECT a.id_ligne, m.valeur
  FROM arret a
  JOIN (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) c ON c.id_arret = a.id_arret AND c.type_capteur = 'CO2'
  JOIN (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m ON m.id_capteur = c.id_capteur)
SELECT v.id_vehicule, v.immatriculation, CAST(AVG(co2.valeur) AS DOUBLE) AS moyenne_co2
FROM vehicule v
JOIN ligne l ON l.id_ligne = v.id_ligne
JOIN co2 ON co2.id_ligne = l.id_ligne
GROUP BY v.id_vehicule, v.immatriculation
ORDER BY moyenne_co2 DESC
