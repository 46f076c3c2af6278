-- Stop links, one row per element: (id_arret, kind, pos, id, nom).
WITH stops AS (SELECT DISTINCT id_arret FROM arret WHERE id_arret IS NOT NULL),
names AS (SELECT DISTINCT ON (id_quartier) id_quartier, nom FROM quartier WHERE id_quartier IS NOT NULL
          ORDER BY id_quartier, nom NULLS FIRST),
links AS (SELECT DISTINCT id_arret, id_quartier FROM arret_quartier WHERE id_arret IS NOT NULL AND id_quartier IS NOT NULL),
sensors AS (SELECT DISTINCT id_arret, id_capteur FROM capteur WHERE id_arret IS NOT NULL AND id_capteur IS NOT NULL)
SELECT s.id_arret, 'quartier' AS kind,
       CAST(ROW_NUMBER() OVER (PARTITION BY s.id_arret ORDER BY l.id_quartier) - 1 AS INTEGER) AS pos,
       l.id_quartier AS id, n.nom
FROM stops s JOIN links l ON l.id_arret = s.id_arret LEFT JOIN names n ON n.id_quartier = l.id_quartier
UNION ALL
SELECT s.id_arret, 'capteur',
       CAST(ROW_NUMBER() OVER (PARTITION BY s.id_arret ORDER BY c.id_capteur) - 1 AS INTEGER),
       c.id_capteur, NULL
FROM stops s JOIN sensors c ON c.id_arret = s.id_arret
