-- Share of trips with incidents per line name over line documents (query C, document form).
WITH per_line AS (
  SELECT t.id_ligne,
         COUNT(DISTINCT t.id_trafic) AS n,
         COUNT(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM incident i WHERE i.id_trafic = t.id_trafic)
                             THEN t.id_trafic END) AS w
  FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
   AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)) t GROUP BY t.id_ligne
), per_name AS (
  SELECT l.nom_ligne, SUM(COALESCE(p.w, 0)) AS w, SUM(COALESCE(p.n, 0)) AS n
  FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
   ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l LEFT JOIN per_line p ON p.id_ligne = l.id_ligne
  GROUP BY l.nom_ligne
)
SELECT nom_ligne, CAST(w AS BIGINT) AS nb_trafic_avec_incident, CAST(n AS BIGINT) AS nb_total_trafic,
       COALESCE(CAST(100.0 AS DOUBLE) * (w) / NULLIF(n, 0), 0.0) AS taux_incident_pourcent
FROM per_name
ORDER BY taux_incident_pourcent DESC
