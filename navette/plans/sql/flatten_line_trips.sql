-- One row per trip nested in a line document, with its position.
WITH inc AS (SELECT id_trafic, COUNT(*) AS n FROM incident WHERE id_trafic IS NOT NULL GROUP BY id_trafic)
SELECT t.id_ligne,
       CAST(ROW_NUMBER() OVER (PARTITION BY t.id_ligne
            ORDER BY t.id_trafic NULLS FIRST, t.retard_minutes NULLS FIRST) - 1 AS INTEGER) AS pos,
       t.id_trafic, t.retard_minutes, CAST(COALESCE(inc.n, 0) AS INTEGER) AS nb_incidents
FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
   AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)) t LEFT JOIN inc ON inc.id_trafic = t.id_trafic
