-- Share of zero-delay trips over all trips nested in line documents (query G, document form).
SELECT CAST(COUNT(*) AS BIGINT) AS total_trajets,
       CAST(SUM(CASE WHEN retard_minutes = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trajets_sans_retard,
       CAST(100.0 AS DOUBLE) * (SUM(CASE WHEN retard_minutes = 0 THEN 1 ELSE 0 END)) / NULLIF(COUNT(*), 0) AS taux_ponctualite_global_pourcent
FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
   AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL))
HAVING COUNT(*) > 0
