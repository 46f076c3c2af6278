-- Share of electric vehicles per bus line name over the vehicle caches (query L, document form).
SELECT l.nom_ligne,
       CAST(COUNT(*) AS BIGINT) AS total_vehicules,
       CAST(SUM(CASE WHEN v.type_vehicule = 'Electrique' THEN 1 ELSE 0 END) AS BIGINT) AS nb_electriques,
       CAST(100.0 AS DOUBLE) * (SUM(CASE WHEN v.type_vehicule = 'Electrique' THEN 1 ELSE 0 END)) / NULLIF(COUNT(*), 0) AS pourcentage_electrique
FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
   ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l JOIN vehicule v ON v.id_ligne = l.id_ligne
WHERE l.type = 'Bus' AND v.immatriculation IS NOT NULL
GROUP BY l.nom_ligne
ORDER BY pourcentage_electrique DESC
