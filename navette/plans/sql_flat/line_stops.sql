-- Stops of each line, one row per element: (id_ligne, pos, id_arret, nom, latitude, longitude, nb_quartiers, nb_horaires, nb_capteurs).
WITH stops AS (
  SELECT id_arret, nom, id_ligne,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude
  FROM arret
  WHERE id_arret IS NOT NULL AND id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)
),
districts AS (SELECT id_arret, COUNT(DISTINCT id_quartier) AS n FROM arret_quartier
              WHERE id_arret IS NOT NULL AND id_quartier IS NOT NULL GROUP BY id_arret),
calls AS (SELECT id_arret, COUNT(*) AS n FROM horaire WHERE id_arret IS NOT NULL GROUP BY id_arret),
sensors AS (SELECT id_arret, COUNT(DISTINCT id_capteur) AS n FROM capteur
            WHERE id_arret IS NOT NULL AND id_capteur IS NOT NULL GROUP BY id_arret)
SELECT s.id_ligne,
       CAST(ROW_NUMBER() OVER (PARTITION BY s.id_ligne ORDER BY s.id_arret, s.nom NULLS FIRST,
            s.latitude NULLS FIRST, s.longitude NULLS FIRST) - 1 AS INTEGER) AS pos,
       s.id_arret, s.nom, s.latitude, s.longitude,
       CAST(COALESCE(d.n, 0) AS INTEGER) AS nb_quartiers,
       CAST(COALESCE(c.n, 0) AS INTEGER) AS nb_horaires,
       CAST(COALESCE(se.n, 0) AS INTEGER) AS nb_capteurs
FROM stops s
LEFT JOIN districts d ON d.id_arret = s.id_arret
LEFT JOIN calls c ON c.id_arret = s.id_arret
LEFT JOIN sensors se ON se.id_arret = s.id_arret
