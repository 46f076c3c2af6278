-- Share of trips with an incident per line name (query C, relational form).
WITH trips AS (
  SELECT l.nom_ligne, t.id_trafic,
         EXISTS (SELECT 1 FROM incident i WHERE i.id_trafic = t.id_trafic) AS has_incident
  FROM ligne l JOIN trafic t ON t.id_ligne = l.id_ligne
  WHERE t.id_trafic IS NOT NULL
), per_name AS (
  SELECT nom_ligne,
         COUNT(DISTINCT CASE WHEN has_incident THEN id_trafic END) AS w,
         COUNT(DISTINCT id_trafic) AS n
  FROM trips GROUP BY nom_ligne
)
SELECT n.nom_ligne,
       CAST(COALESCE(p.w, 0) AS BIGINT) AS nb_trafic_avec_incident,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS nb_total_trafic,
       COALESCE(CAST(100.0 AS DOUBLE) * (p.w) / NULLIF(p.n, 0), 0.0) AS taux_incident_pourcent
FROM (SELECT DISTINCT nom_ligne FROM ligne) n
LEFT JOIN per_name p ON p.nom_ligne IS NOT DISTINCT FROM n.nom_ligne
ORDER BY taux_incident_pourcent DESC
