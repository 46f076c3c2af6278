-- Line documents with a trip over 10 minutes late and no trip with incidents (query F, document form).
SELECT l.nom_ligne FROM (SELECT DISTINCT ON (id_ligne) * FROM (SELECT id_ligne, nom_ligne, type, CASE WHEN isnan(frequentation_moyenne) THEN NULL ELSE frequentation_moyenne END AS frequentation_moyenne FROM ligne) WHERE id_ligne IS NOT NULL
   ORDER BY id_ligne, nom_ligne NULLS FIRST, type NULLS FIRST, frequentation_moyenne NULLS FIRST) l
WHERE EXISTS (SELECT 1 FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
   AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)) t WHERE t.id_ligne = l.id_ligne AND t.retard_minutes > 10)
  AND NOT EXISTS (SELECT 1 FROM (SELECT t.* FROM trafic t WHERE t.id_trafic IS NOT NULL
   AND t.id_ligne IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)) t JOIN incident i ON i.id_trafic = t.id_trafic
                  WHERE t.id_ligne = l.id_ligne)
