-- Driver caches, one row per element: (id_ligne, pos, id_chauffeur, nom_chauffeur).
SELECT v.id_ligne,
       CAST(ROW_NUMBER() OVER (PARTITION BY v.id_ligne ORDER BY v.id_vehicule NULLS FIRST,
            c.nom NULLS FIRST) - 1 AS INTEGER) AS pos,
       c.id_chauffeur, c.nom AS nom_chauffeur
FROM vehicule v JOIN chauffeur c ON c.id_chauffeur = v.id_chauffeur
WHERE c.nom IS NOT NULL
  AND v.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)
