-- Mean daily boardings per line from calls nested in its stops (query B, document form).
WITH calls AS (
  SELECT a.id_ligne, CAST(CASE WHEN regexp_full_match(h.heure_prevue, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(h.heure_prevue AS TIMESTAMP) END AS DATE) AS jour, COALESCE(h.passagers_estimes, 0) AS p
  FROM horaire h
  JOIN arret a ON a.id_arret = h.id_arret
  WHERE a.id_ligne IN (SELECT id_ligne FROM ligne)
), daily AS (SELECT id_ligne, jour, SUM(p) AS total FROM calls GROUP BY id_ligne, jour)
SELECT id_ligne, CAST(AVG(total) AS DOUBLE) AS moyenne_passagers_jour
FROM daily GROUP BY id_ligne
ORDER BY moyenne_passagers_jour DESC
