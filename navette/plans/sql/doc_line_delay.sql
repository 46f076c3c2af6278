-- Mean trip delay per line name over line documents (query A, document form).
SELECT l.nom_ligne, CAST(AVG(t.retard_minutes) AS DOUBLE) AS moyenne_retard_minutes
FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
   ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l JOIN (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
   AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)) t ON t.id_ligne = l.id_ligne
WHERE t.retard_minutes IS NOT NULL
GROUP BY l.nom_ligne
ORDER BY moyenne_retard_minutes DESC
