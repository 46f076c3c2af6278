-- Sensor document headers: (id_capteur, type_capteur, longitude, latitude, id_arret, nom, id_ligne, nom_ligne).
WITH s AS (SELECT DISTINCT ON (id_capteur) id_capteur, id_arret, type_capteur,
                  CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
                  CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude
           FROM capteur WHERE id_capteur IS NOT NULL
           ORDER BY id_capteur, id_arret NULLS FIRST, type_capteur NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST),
stops AS (SELECT DISTINCT ON (id_arret) id_arret, nom, id_ligne FROM arret WHERE id_arret IS NOT NULL
          ORDER BY id_arret, nom NULLS FIRST, id_ligne NULLS FIRST),
lines AS (SELECT DISTINCT ON (id_ligne) id_ligne, nom_ligne FROM ligne WHERE id_ligne IS NOT NULL
          ORDER BY id_ligne, nom_ligne NULLS FIRST)
SELECT s.id_capteur, s.type_capteur,
       CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN s.longitude END AS longitude,
       CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN s.latitude END AS latitude,
       st.id_arret, st.nom, st.id_ligne, l.nom_ligne
FROM s LEFT JOIN stops st ON st.id_arret = s.id_arret LEFT JOIN lines l ON l.id_ligne = st.id_ligne
