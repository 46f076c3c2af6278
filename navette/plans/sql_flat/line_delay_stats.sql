-- Delay summary of each line: (id_ligne, total_retard, nb_trajets, moyenne_precalc), NULLs without trips.
WITH s AS (
  SELECT id_ligne, CAST(COALESCE(SUM(retard_minutes), 0) AS DOUBLE) AS total_retard,
         CAST(COUNT(retard_minutes) AS BIGINT) AS nb_trajets, CAST(AVG(retard_minutes) AS DOUBLE) AS moyenne_precalc
  FROM trafic WHERE id_trafic IS NOT NULL AND id_ligne IS NOT NULL GROUP BY id_ligne
)
SELECT l.id_ligne, s.total_retard, s.nb_trajets, s.moyenne_precalc
FROM (SELECT DISTINCT id_ligne FROM ligne WHERE id_ligne IS NOT NULL) l LEFT JOIN s ON s.id_ligne = l.id_ligne
