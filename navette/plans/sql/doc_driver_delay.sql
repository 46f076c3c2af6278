-- Mean delay per driver name, merging stored line totals over driver cache entries (query K, document form).
WITH stats AS (
  SELECT id_ligne, COALESCE(SUM(retard_minutes), 0) AS total, COUNT(retard_minutes) AS n
  FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
   AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)) GROUP BY id_ligne
), entries AS (
  SELECT v.id_ligne, ch.nom
  FROM vehicule v JOIN chauffeur ch ON ch.id_chauffeur = v.id_chauffeur
  WHERE ch.nom IS NOT NULL
)
SELECT e.nom,
       COALESCE(CAST(SUM(s.total) AS DOUBLE) / NULLIF(SUM(s.n), 0), 0.0) AS moyenne_retard_minutes
FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
   ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l
JOIN stats s ON s.id_ligne = l.id_ligne
JOIN entries e ON e.id_ligne = l.id_ligne
GROUP BY e.nom
ORDER BY moyenne_retard_minutes DESC
