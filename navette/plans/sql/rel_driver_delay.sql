-- Mean delay per driver name over the trips of their vehicles' lines (query K, relational form).
SELECT ch.nom, CAST(AVG(t.retard_minutes) AS DOUBLE) AS moyenne_retard_minutes
FROM chauffeur ch
JOIN vehicule v ON v.id_chauffeur = ch.id_chauffeur
JOIN trafic t ON t.id_ligne = v.id_ligne
GROUP BY ch.nom
ORDER BY moyenne_retard_minutes DESC
