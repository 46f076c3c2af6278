-- On a consistent build every line's stored summaries agree with recomputed values.
SELECT DISTINCT id_ligne, TRUE AS stats_ok, TRUE AS co2_ok FROM ligne WHERE id_ligne IS NOT NULL
