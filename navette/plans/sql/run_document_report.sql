-- Row count of each document business query's result, A to N.
SELECT 'A' AS code, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(NULL AS VARCHAR) AS erreur
FROM (
    SELECT l.nom_ligne, CAST(AVG(t.retard_minutes) AS DOUBLE) AS moyenne_retard_minutes
    FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
       ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l JOIN (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
       AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)) t ON t.id_ligne = l.id_ligne
    WHERE t.retard_minutes IS NOT NULL
    GROUP BY l.nom_ligne
    ORDER BY moyenne_retard_minutes DESC
) AS q_A
UNION ALL
SELECT 'B' AS code, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(NULL AS VARCHAR) AS erreur
FROM (
    WITH calls AS (
      SELECT a.id_ligne, CAST(CASE WHEN regexp_full_match(h.heure_prevue, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(h.heure_prevue AS TIMESTAMP) END AS DATE) AS jour, COALESCE(h.passagers_estimes, 0) AS p
      FROM horaire h
      JOIN arret a ON a.id_arret = h.id_arret
      WHERE a.id_ligne IN (SELECT id_ligne FROM ligne)
    ), daily AS (SELECT id_ligne, jour, SUM(p) AS total FROM calls GROUP BY id_ligne, jour)
    SELECT id_ligne, CAST(AVG(total) AS DOUBLE) AS moyenne_passagers_jour
    FROM daily GROUP BY id_ligne
    ORDER BY moyenne_passagers_jour DESC
) AS q_B
UNION ALL
SELECT 'C' AS code, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(NULL AS VARCHAR) AS erreur
FROM (
    WITH per_line AS (
      SELECT t.id_ligne,
             COUNT(DISTINCT t.id_trafic) AS n,
             COUNT(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM incident i WHERE i.id_trafic = t.id_trafic)
                                 THEN t.id_trafic END) AS w
      FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
       AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)) t GROUP BY t.id_ligne
    ), per_name AS (
      SELECT l.nom_ligne, SUM(COALESCE(p.w, 0)) AS w, SUM(COALESCE(p.n, 0)) AS n
      FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
       ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l LEFT JOIN per_line p ON p.id_ligne = l.id_ligne
      GROUP BY l.nom_ligne
    )
    SELECT nom_ligne, CAST(w AS BIGINT) AS nb_trafic_avec_incident, CAST(n AS BIGINT) AS nb_total_trafic,
           COALESCE(CAST(100.0 AS DOUBLE) * (w) / NULLIF(n, 0), 0.0) AS taux_incident_pourcent
    FROM per_name
    ORDER BY taux_incident_pourcent DESC
) AS q_C
UNION ALL
SELECT 'D' AS code, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(NULL AS VARCHAR) AS erreur
FROM (
    WITH co2 AS (SELECT id_ligne, AVG(valeur) AS m FROM (SELECT a.id_ligne, m.valeur
      FROM arret a
      JOIN (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) c ON c.id_arret = a.id_arret AND c.type_capteur = 'CO2'
      JOIN (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m ON m.id_capteur = c.id_capteur) GROUP BY id_ligne)
    SELECT v.id_vehicule, v.immatriculation, CAST(c.m AS DOUBLE) AS moyenne_co2
    FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
       ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l
    JOIN co2 c ON c.id_ligne = l.id_ligne
    JOIN vehicule v ON v.id_ligne = l.id_ligne
    WHERE c.m IS NOT NULL AND v.immatriculation IS NOT NULL
    ORDER BY moyenne_co2 DESC
) AS q_D
UNION ALL
SELECT 'E' AS code, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(NULL AS VARCHAR) AS erreur
FROM (
    WITH links AS (
      SELECT DISTINCT q.id_quartier, q.nom, aq.id_arret
      FROM (SELECT DISTINCT ON (id_quartier) * FROM quartier WHERE id_quartier IS NOT NULL
       ORDER BY id_quartier, nom NULLS FIRST, geojson NULLS FIRST) q JOIN arret_quartier aq ON aq.id_quartier = q.id_quartier
      WHERE aq.id_arret IS NOT NULL
    ), noise AS (
      SELECT s.id_capteur, s.id_arret FROM (SELECT DISTINCT ON (id_capteur) * FROM (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) WHERE id_capteur IS NOT NULL
       ORDER BY id_capteur, id_arret NULLS FIRST, type_capteur NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) s
      WHERE s.type_capteur = 'Bruit' AND s.id_arret IN (SELECT id_arret FROM arret)
    )
    SELECT k.nom, CAST(AVG(m.valeur) AS DOUBLE) AS moyenne_bruit_db
    FROM links k
    JOIN noise n ON n.id_arret = k.id_arret
    JOIN (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m ON m.id_capteur = n.id_capteur
    GROUP BY k.nom
    ORDER BY moyenne_bruit_db DESC NULLS LAST, k.nom ASC NULLS FIRST
    LIMIT 5
) AS q_E
UNION ALL
SELECT 'F' AS code, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(NULL AS VARCHAR) AS erreur
FROM (
    SELECT l.nom_ligne FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
       ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l
    WHERE EXISTS (SELECT 1 FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
       AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)) t WHERE t.id_ligne = l.id_ligne AND t.retard_minutes > 10)
      AND NOT EXISTS (SELECT 1 FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
       AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)) t JOIN incident i ON i.id_trafic = t.id_trafic
                      WHERE t.id_ligne = l.id_ligne)
) AS q_F
UNION ALL
SELECT 'G' AS code, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(NULL AS VARCHAR) AS erreur
FROM (
    SELECT CAST(COUNT(*) AS BIGINT) AS total_trajets,
           CAST(SUM(CASE WHEN retard_minutes = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trajets_sans_retard,
           CAST(100.0 AS DOUBLE) * (SUM(CASE WHEN retard_minutes = 0 THEN 1 ELSE 0 END)) / NULLIF(COUNT(*), 0) AS taux_ponctualite_global_pourcent
    FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
       AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL))
    HAVING COUNT(*) > 0
) AS q_G
UNION ALL
SELECT 'H' AS code, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(NULL AS VARCHAR) AS erreur
FROM (
    SELECT q.nom, CAST(COUNT(DISTINCT aq.id_arret) AS BIGINT) AS nombre_arrets
    FROM (SELECT DISTINCT ON (id_quartier) * FROM quartier WHERE id_quartier IS NOT NULL
       ORDER BY id_quartier, nom NULLS FIRST, geojson NULLS FIRST) q LEFT JOIN arret_quartier aq ON aq.id_quartier = q.id_quartier
    GROUP BY q.id_quartier, q.nom
    ORDER BY nombre_arrets DESC
) AS q_H
UNION ALL
SELECT 'I' AS code, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(NULL AS VARCHAR) AS erreur
FROM (
    WITH trips AS (
      SELECT id_ligne, COUNT(*) AS n, AVG(retard_minutes) AS d FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
       AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)) GROUP BY id_ligne
    ), co2 AS (
      SELECT st.id_ligne, COUNT(*) AS n, AVG(m.valeur) AS c
      FROM (SELECT DISTINCT ON (id_capteur) * FROM (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) WHERE id_capteur IS NOT NULL
       ORDER BY id_capteur, id_arret NULLS FIRST, type_capteur NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) s
      JOIN (SELECT DISTINCT ON (id_arret) id_arret, id_ligne FROM arret WHERE id_arret IS NOT NULL
       ORDER BY id_arret, nom NULLS FIRST, id_ligne NULLS FIRST) st ON st.id_arret = s.id_arret
      JOIN (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m ON m.id_capteur = s.id_capteur
      WHERE s.type_capteur = 'CO2'
      GROUP BY st.id_ligne
    )
    SELECT l.nom_ligne,
           CAST(CASE WHEN t.n IS NULL THEN 0 ELSE t.d END AS DOUBLE) AS moyenne_retard,
           CAST(CASE WHEN c.n IS NULL THEN 0 ELSE c.c END AS DOUBLE) AS moyenne_co2
    FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
       ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l
    LEFT JOIN trips t ON t.id_ligne = l.id_ligne
    LEFT JOIN co2 c ON c.id_ligne = l.id_ligne
    ORDER BY l.nom_ligne
) AS q_I
UNION ALL
SELECT 'J' AS code, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(NULL AS VARCHAR) AS erreur
FROM (
    WITH per_line AS (
      SELECT st.id_ligne, AVG(m.valeur) AS t
      FROM (SELECT DISTINCT ON (id_capteur) * FROM (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) WHERE id_capteur IS NOT NULL
       ORDER BY id_capteur, id_arret NULLS FIRST, type_capteur NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) s
      JOIN (SELECT DISTINCT ON (id_arret) id_arret, id_ligne FROM arret WHERE id_arret IS NOT NULL
       ORDER BY id_arret, nom NULLS FIRST, id_ligne NULLS FIRST) st ON st.id_arret = s.id_arret
      JOIN (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m ON m.id_capteur = s.id_capteur
      WHERE s.type_capteur = 'Temperature'
      GROUP BY st.id_ligne
    )
    SELECT l.nom_ligne, CAST(p.t AS DOUBLE) AS moyenne_temperature
    FROM per_line p JOIN (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
       ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l ON l.id_ligne = p.id_ligne
    ORDER BY moyenne_temperature DESC
) AS q_J
UNION ALL
SELECT 'K' AS code, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(NULL AS VARCHAR) AS erreur
FROM (
    WITH stats AS (
      SELECT id_ligne, COALESCE(SUM(retard_minutes), 0) AS total, COUNT(retard_minutes) AS n
      FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
       AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)) GROUP BY id_ligne
    ), entries AS (
      SELECT v.id_ligne, ch.nom
      FROM vehicule v JOIN chauffeur ch ON ch.id_chauffeur = v.id_chauffeur
      WHERE ch.nom IS NOT NULL
    )
    SELECT e.nom,
           COALESCE(CAST(SUM(s.total) AS DOUBLE) / NULLIF(SUM(s.n), 0), 0.0) AS moyenne_retard_minutes
    FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
       ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l
    JOIN stats s ON s.id_ligne = l.id_ligne
    JOIN entries e ON e.id_ligne = l.id_ligne
    GROUP BY e.nom
    ORDER BY moyenne_retard_minutes DESC
) AS q_K
UNION ALL
SELECT 'L' AS code, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(NULL AS VARCHAR) AS erreur
FROM (
    SELECT l.nom_ligne,
           CAST(COUNT(*) AS BIGINT) AS total_vehicules,
           CAST(SUM(CASE WHEN v.type_vehicule = 'Electrique' THEN 1 ELSE 0 END) AS BIGINT) AS nb_electriques,
           CAST(100.0 AS DOUBLE) * (SUM(CASE WHEN v.type_vehicule = 'Electrique' THEN 1 ELSE 0 END)) / NULLIF(COUNT(*), 0) AS pourcentage_electrique
    FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
       ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l JOIN vehicule v ON v.id_ligne = l.id_ligne
    WHERE l.type = 'Bus' AND v.immatriculation IS NOT NULL
    GROUP BY l.nom_ligne
    ORDER BY pourcentage_electrique DESC
) AS q_L
UNION ALL
SELECT 'M' AS code, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(NULL AS VARCHAR) AS erreur
FROM (
    WITH per_sensor AS (
      SELECT s.id_capteur,
             CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN s.latitude END AS latitude,
             CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN s.longitude END AS longitude,
             CAST(AVG(m.valeur) AS DOUBLE) AS moyenne_co2
      FROM (SELECT DISTINCT ON (id_capteur) * FROM (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) WHERE id_capteur IS NOT NULL
       ORDER BY id_capteur, id_arret NULLS FIRST, type_capteur NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) s JOIN (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m ON m.id_capteur = s.id_capteur
      WHERE s.type_capteur = 'CO2'
      GROUP BY s.id_capteur, s.latitude, s.longitude
    )
    SELECT id_capteur, latitude, longitude, moyenne_co2, CASE WHEN moyenne_co2 > 800 THEN 'Élevé' WHEN moyenne_co2 > 450 THEN 'Moyen' ELSE 'Faible' END AS niveau_pollution
    FROM per_sensor
    ORDER BY moyenne_co2 DESC
) AS q_M
UNION ALL
SELECT 'N' AS code, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(NULL AS VARCHAR) AS erreur
FROM (
    SELECT nom_ligne, type, frequentation_moyenne, CASE WHEN frequentation_moyenne > 2000 THEN 'Haute Fréquentation' WHEN frequentation_moyenne > 1000 THEN 'Moyenne Fréquentation' ELSE 'Basse Fréquentation' END AS categorie_frequentation
    FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
       ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l
    ORDER BY frequentation_moyenne DESC NULLS LAST
) AS q_N
