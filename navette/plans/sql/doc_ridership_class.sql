-- Ridership band of each line document (query N, document form).
SELECT nom_ligne, type, frequentation_moyenne, CASE WHEN frequentation_moyenne > 2000 THEN 'Haute Fréquentation' WHEN frequentation_moyenne > 1000 THEN 'Moyenne Fréquentation' ELSE 'Basse Fréquentation' END AS categorie_frequentation
FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
   ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l
ORDER BY frequentation_moyenne DESC NULLS LAST
