-- Mean trip delay per line name (query A, relational form).
SELECT l.nom_ligne, CAST(AVG(t.retard_minutes) AS DOUBLE) AS moyenne_retard_minutes
FROM ligne l JOIN trafic t ON t.id_ligne = l.id_ligne
GROUP BY l.nom_ligne
ORDER BY moyenne_retard_minutes DESC
