-- Number of stop links per district name, zeros included (query H, relational form).
SELECT q.nom, CAST(COUNT(aq.id_arret) AS BIGINT) AS nombre_arrets
FROM quartier q LEFT JOIN arret_quartier aq ON aq.id_quartier = q.id_quartier
GROUP BY q.nom
ORDER BY nombre_arrets DESC
