-- Ridership band of every line (query N, relational form).
SELECT nom_ligne, type, frequentation_moyenne, CASE WHEN frequentation_moyenne > 2000 THEN 'Haute Fréquentation' WHEN frequentation_moyenne > 1000 THEN 'Moyenne Fréquentation' ELSE 'Basse Fréquentation' END AS categorie_frequentation
FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) l
ORDER BY frequentation_moyenne DESC NULLS LAST
