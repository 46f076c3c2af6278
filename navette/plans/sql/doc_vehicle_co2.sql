-- Each cached vehicle with its line's stored mean CO2 (query D, document form).
WITH co2 AS (SELECT id_ligne, AVG(valeur) AS m FROM (SELECT a.id_ligne, m.valeur
  FROM arret a
  JOIN (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) c ON c.id_arret = a.id_arret AND c.type_capteur = 'CO2'
  JOIN (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m ON m.id_capteur = c.id_capteur) GROUP BY id_ligne)
SELECT v.id_vehicule, v.immatriculation, CAST(c.m AS DOUBLE) AS moyenne_co2
FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
   ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l
JOIN co2 c ON c.id_ligne = l.id_ligne
JOIN vehicule v ON v.id_ligne = l.id_ligne
WHERE c.m IS NOT NULL AND v.immatriculation IS NOT NULL
ORDER BY moyenne_co2 DESC
