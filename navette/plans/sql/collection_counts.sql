-- Documents per stored collection and whether it is ready.
SELECT collection, documents, CASE WHEN documents > 0 THEN 'Ready' ELSE 'Empty' END AS etat
FROM (
    SELECT 'lignes' AS collection, CAST(COUNT(DISTINCT id_ligne) AS BIGINT) AS documents FROM ligne
    UNION ALL
    SELECT 'quartiers', CAST(COUNT(DISTINCT id_quartier) AS BIGINT) FROM quartier
    UNION ALL
    SELECT 'capteurs', CAST(COUNT(DISTINCT id_capteur) AS BIGINT) FROM capteur
) AS c
