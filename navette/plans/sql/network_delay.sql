-- Network-wide mean delay over the trips nested in line documents.
SELECT CAST(COALESCE(SUM(retard_minutes), 0) AS DOUBLE) AS total_retard,
       CAST(COUNT(retard_minutes) AS BIGINT) AS nb_trajets,
       CAST(SUM(retard_minutes) AS DOUBLE) / NULLIF(COUNT(retard_minutes), 0) AS moyenne_retard
FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
   AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL))
