-- Per-line mean delay and CO2 from the stored line summaries.
WITH co2 AS (SELECT id_ligne, AVG(valeur) AS m FROM (SELECT a.id_ligne, m.valeur
  FROM arret a
  JOIN (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) c ON c.id_arret = a.id_arret AND c.type_capteur = 'CO2'
  JOIN (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m ON m.id_capteur = c.id_capteur) GROUP BY id_ligne),
trips AS (SELECT id_ligne, SUM(retard_minutes) AS s, COUNT(retard_minutes) AS n FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
   AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)) GROUP BY id_ligne)
SELECT l.id_ligne, l.nom_ligne,
       CAST(t.s AS DOUBLE) / NULLIF(t.n, 0) AS moyenne_retard,
       CAST(c.m AS DOUBLE) AS co2_moyen_ligne
FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
   ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l
LEFT JOIN trips t ON t.id_ligne = l.id_ligne
LEFT JOIN co2 c ON c.id_ligne = l.id_ligne
