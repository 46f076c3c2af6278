-- Network-wide share of trips with zero delay (query G, relational form).
SELECT CAST(COUNT(*) AS BIGINT) AS total_trajets,
       CAST(SUM(CASE WHEN retard_minutes = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trajets_sans_retard,
       CAST(100.0 AS DOUBLE) * (SUM(CASE WHEN retard_minutes = 0 THEN 1 ELSE 0 END)) / NULLIF(COUNT(*), 0) AS taux_ponctualite_global_pourcent
FROM trafic
