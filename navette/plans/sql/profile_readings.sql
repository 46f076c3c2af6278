-- Summary statistics of the numeric columns of the readings table.
WITH m AS (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure),
long AS (
  SELECT 'id_mesure' AS colonne, 0 AS i, CAST(id_mesure AS DOUBLE) AS v FROM m
  UNION ALL SELECT 'id_capteur', 1, CAST(id_capteur AS DOUBLE) FROM m
  UNION ALL SELECT 'valeur', 2, valeur FROM m
)
SELECT colonne, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(COUNT(v) AS BIGINT) AS nb,
       AVG(v) AS moyenne, STDDEV_SAMP(v) AS ecart_type, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS q25, QUANTILE_CONT(v, 0.5) AS q50, QUANTILE_CONT(v, 0.75) AS q75,
       MAX(v) AS max
FROM long GROUP BY colonne, i ORDER BY i
