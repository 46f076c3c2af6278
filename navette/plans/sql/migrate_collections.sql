-- Documents written per collection: one per distinct non-null id.
SELECT 'lignes' AS collection, CAST(COUNT(DISTINCT id_ligne) AS BIGINT) AS documents FROM ligne
UNION ALL
SELECT 'quartiers', CAST(COUNT(DISTINCT id_quartier) AS BIGINT) FROM quartier
UNION ALL
SELECT 'capteurs', CAST(COUNT(DISTINCT id_capteur) AS BIGINT) FROM capteur
