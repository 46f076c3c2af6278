-- Vehicle caches, one row per element: (id_ligne, pos, id_vehicule, immatriculation, type_vehicule).
SELECT v.id_ligne,
       CAST(ROW_NUMBER() OVER (PARTITION BY v.id_ligne ORDER BY v.id_vehicule NULLS FIRST,
            v.immatriculation NULLS FIRST, v.type_vehicule NULLS FIRST) - 1 AS INTEGER) AS pos,
       v.id_vehicule, v.immatriculation, v.type_vehicule
FROM vehicule v
WHERE v.immatriculation IS NOT NULL
  AND v.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)
