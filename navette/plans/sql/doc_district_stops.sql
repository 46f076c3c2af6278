-- Number of distinct stops in each district document (query H, document form).
SELECT q.nom, CAST(COUNT(DISTINCT aq.id_arret) AS BIGINT) AS nombre_arrets
FROM (SELECT DISTINCT ON (id_quartier) * FROM quartier WHERE id_quartier IS NOT NULL
   ORDER BY id_quartier, nom NULLS FIRST, geojson NULLS FIRST) q LEFT JOIN arret_quartier aq ON aq.id_quartier = q.id_quartier
GROUP BY q.id_quartier, q.nom
ORDER BY nombre_arrets DESC
