-- Per line document, in-document mean delay and mean CO2 from sensor documents (query I, document form).
WITH trips AS (
  SELECT id_ligne, COUNT(*) AS n, AVG(retard_minutes) AS d FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
   AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)) GROUP BY id_ligne
), co2 AS (
  SELECT st.id_ligne, COUNT(*) AS n, AVG(m.valeur) AS c
  FROM (SELECT DISTINCT ON (id_capteur) * FROM (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) WHERE id_capteur IS NOT NULL
   ORDER BY id_capteur, id_arret NULLS FIRST, type_capteur NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) s
  JOIN (SELECT DISTINCT ON (id_arret) id_arret, id_ligne FROM arret WHERE id_arret IS NOT NULL
   ORDER BY id_arret, nom NULLS FIRST, id_ligne NULLS FIRST) st ON st.id_arret = s.id_arret
  JOIN (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m ON m.id_capteur = s.id_capteur
  WHERE s.type_capteur = 'CO2'
  GROUP BY st.id_ligne
)
SELECT l.nom_ligne,
       CAST(CASE WHEN t.n IS NULL THEN 0 ELSE t.d END AS DOUBLE) AS moyenne_retard,
       CAST(CASE WHEN c.n IS NULL THEN 0 ELSE c.c END AS DOUBLE) AS moyenne_co2
FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
   ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l
LEFT JOIN trips t ON t.id_ligne = l.id_ligne
LEFT JOIN co2 c ON c.id_ligne = l.id_ligne
ORDER BY l.nom_ligne
