-- Stops of each district document, one row per element: (id_quartier, pos, id_arret, nom, id_ligne, nom_ligne).
WITH d AS (SELECT DISTINCT id_quartier FROM quartier WHERE id_quartier IS NOT NULL),
links AS (SELECT DISTINCT id_quartier, id_arret FROM arret_quartier WHERE id_quartier IS NOT NULL AND id_arret IS NOT NULL),
stops AS (SELECT DISTINCT ON (id_arret) id_arret, nom, id_ligne FROM arret WHERE id_arret IS NOT NULL
          ORDER BY id_arret, nom NULLS FIRST, id_ligne NULLS FIRST),
lines AS (SELECT DISTINCT ON (id_ligne) id_ligne, nom_ligne FROM ligne WHERE id_ligne IS NOT NULL
          ORDER BY id_ligne, nom_ligne NULLS FIRST)
SELECT k.id_quartier,
       CAST(ROW_NUMBER() OVER (PARTITION BY k.id_quartier ORDER BY k.id_arret) - 1 AS INTEGER) AS pos,
       k.id_arret, s.nom, s.id_ligne, l.nom_ligne
FROM d JOIN links k ON k.id_quartier = d.id_quartier
LEFT JOIN stops s ON s.id_arret = k.id_arret
LEFT JOIN lines l ON l.id_ligne = s.id_ligne
