-- Row count of each source table.
SELECT 'ligne' AS "table", CAST(COUNT(*) AS BIGINT) AS nb_lignes FROM ligne
UNION ALL
SELECT 'quartier' AS "table", CAST(COUNT(*) AS BIGINT) AS nb_lignes FROM quartier
UNION ALL
SELECT 'arret' AS "table", CAST(COUNT(*) AS BIGINT) AS nb_lignes FROM arret
UNION ALL
SELECT 'arret_quartier' AS "table", CAST(COUNT(*) AS BIGINT) AS nb_lignes FROM arret_quartier
UNION ALL
SELECT 'chauffeur' AS "table", CAST(COUNT(*) AS BIGINT) AS nb_lignes FROM chauffeur
UNION ALL
SELECT 'vehicule' AS "table", CAST(COUNT(*) AS BIGINT) AS nb_lignes FROM vehicule
UNION ALL
SELECT 'horaire' AS "table", CAST(COUNT(*) AS BIGINT) AS nb_lignes FROM horaire
UNION ALL
SELECT 'trafic' AS "table", CAST(COUNT(*) AS BIGINT) AS nb_lignes FROM trafic
UNION ALL
SELECT 'incident' AS "table", CAST(COUNT(*) AS BIGINT) AS nb_lignes FROM incident
UNION ALL
SELECT 'capteur' AS "table", CAST(COUNT(*) AS BIGINT) AS nb_lignes FROM capteur
UNION ALL
SELECT 'mesure' AS "table", CAST(COUNT(*) AS BIGINT) AS nb_lignes FROM mesure
