SELECT 'ligne' AS table_source, 'id_ligne' AS colonne, NULL::VARCHAR AS parent, count(*) AS nb_lignes,
  count(*) - count(id_ligne) AS nb_nuls, NULL::BIGINT AS nb_orphelins, count(id_ligne) - count(DISTINCT id_ligne) AS nb_repetes FROM ligne
UNION ALL
SELECT 'quartier' AS table_source, 'id_quartier' AS colonne, NULL::VARCHAR AS parent, count(*) AS nb_lignes,
  count(*) - count(id_quartier) AS nb_nuls, NULL::BIGINT AS nb_orphelins, count(id_quartier) - count(DISTINCT id_quartier) AS nb_repetes FROM quartier
UNION ALL
SELECT 'arret' AS table_source, 'id_arret' AS colonne, NULL::VARCHAR AS parent, count(*) AS nb_lignes,
  count(*) - count(id_arret) AS nb_nuls, NULL::BIGINT AS nb_orphelins, count(id_arret) - count(DISTINCT id_arret) AS nb_repetes FROM arret
UNION ALL
SELECT 'arret', 'id_ligne', 'ligne', count(*), count(*) - count(id_ligne),
  count(*) FILTER (id_ligne IS NOT NULL AND id_ligne NOT IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)), NULL FROM arret
UNION ALL
SELECT 'arret_quartier', 'id_arret', 'arret', count(*), count(*) - count(id_arret),
  count(*) FILTER (id_arret IS NOT NULL AND id_arret NOT IN (SELECT id_arret FROM arret WHERE id_arret IS NOT NULL)), NULL FROM arret_quartier
UNION ALL
SELECT 'arret_quartier', 'id_quartier', 'quartier', count(*), count(*) - count(id_quartier),
  count(*) FILTER (id_quartier IS NOT NULL AND id_quartier NOT IN (SELECT id_quartier FROM quartier WHERE id_quartier IS NOT NULL)), NULL FROM arret_quartier
UNION ALL
SELECT 'chauffeur' AS table_source, 'id_chauffeur' AS colonne, NULL::VARCHAR AS parent, count(*) AS nb_lignes,
  count(*) - count(id_chauffeur) AS nb_nuls, NULL::BIGINT AS nb_orphelins, count(id_chauffeur) - count(DISTINCT id_chauffeur) AS nb_repetes FROM chauffeur
UNION ALL
SELECT 'vehicule' AS table_source, 'id_vehicule' AS colonne, NULL::VARCHAR AS parent, count(*) AS nb_lignes,
  count(*) - count(id_vehicule) AS nb_nuls, NULL::BIGINT AS nb_orphelins, count(id_vehicule) - count(DISTINCT id_vehicule) AS nb_repetes FROM vehicule
UNION ALL
SELECT 'vehicule', 'id_ligne', 'ligne', count(*), count(*) - count(id_ligne),
  count(*) FILTER (id_ligne IS NOT NULL AND id_ligne NOT IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)), NULL FROM vehicule
UNION ALL
SELECT 'vehicule', 'id_chauffeur', 'chauffeur', count(*), count(*) - count(id_chauffeur),
  count(*) FILTER (id_chauffeur IS NOT NULL AND id_chauffeur NOT IN (SELECT id_chauffeur FROM chauffeur WHERE id_chauffeur IS NOT NULL)), NULL FROM vehicule
UNION ALL
SELECT 'horaire' AS table_source, 'id_horaire' AS colonne, NULL::VARCHAR AS parent, count(*) AS nb_lignes,
  count(*) - count(id_horaire) AS nb_nuls, NULL::BIGINT AS nb_orphelins, count(id_horaire) - count(DISTINCT id_horaire) AS nb_repetes FROM horaire
UNION ALL
SELECT 'horaire', 'id_arret', 'arret', count(*), count(*) - count(id_arret),
  count(*) FILTER (id_arret IS NOT NULL AND id_arret NOT IN (SELECT id_arret FROM arret WHERE id_arret IS NOT NULL)), NULL FROM horaire
UNION ALL
SELECT 'horaire', 'id_vehicule', 'vehicule', count(*), count(*) - count(id_vehicule),
  count(*) FILTER (id_vehicule IS NOT NULL AND id_vehicule NOT IN (SELECT id_vehicule FROM vehicule WHERE id_vehicule IS NOT NULL)), NULL FROM horaire
UNION ALL
SELECT 'trafic' AS table_source, 'id_trafic' AS colonne, NULL::VARCHAR AS parent, count(*) AS nb_lignes,
  count(*) - count(id_trafic) AS nb_nuls, NULL::BIGINT AS nb_orphelins, count(id_trafic) - count(DISTINCT id_trafic) AS nb_repetes FROM trafic
UNION ALL
SELECT 'trafic', 'id_ligne', 'ligne', count(*), count(*) - count(id_ligne),
  count(*) FILTER (id_ligne IS NOT NULL AND id_ligne NOT IN (SELECT id_ligne FROM ligne WHERE id_ligne IS NOT NULL)), NULL FROM trafic
UNION ALL
SELECT 'incident' AS table_source, 'id_incident' AS colonne, NULL::VARCHAR AS parent, count(*) AS nb_lignes,
  count(*) - count(id_incident) AS nb_nuls, NULL::BIGINT AS nb_orphelins, count(id_incident) - count(DISTINCT id_incident) AS nb_repetes FROM incident
UNION ALL
SELECT 'incident', 'id_trafic', 'trafic', count(*), count(*) - count(id_trafic),
  count(*) FILTER (id_trafic IS NOT NULL AND id_trafic NOT IN (SELECT id_trafic FROM trafic WHERE id_trafic IS NOT NULL)), NULL FROM incident
UNION ALL
SELECT 'capteur' AS table_source, 'id_capteur' AS colonne, NULL::VARCHAR AS parent, count(*) AS nb_lignes,
  count(*) - count(id_capteur) AS nb_nuls, NULL::BIGINT AS nb_orphelins, count(id_capteur) - count(DISTINCT id_capteur) AS nb_repetes FROM capteur
UNION ALL
SELECT 'capteur', 'id_arret', 'arret', count(*), count(*) - count(id_arret),
  count(*) FILTER (id_arret IS NOT NULL AND id_arret NOT IN (SELECT id_arret FROM arret WHERE id_arret IS NOT NULL)), NULL FROM capteur
UNION ALL
SELECT 'mesure' AS table_source, 'id_mesure' AS colonne, NULL::VARCHAR AS parent, count(*) AS nb_lignes,
  count(*) - count(id_mesure) AS nb_nuls, NULL::BIGINT AS nb_orphelins, count(id_mesure) - count(DISTINCT id_mesure) AS nb_repetes FROM mesure
UNION ALL
SELECT 'mesure', 'id_capteur', 'capteur', count(*), count(*) - count(id_capteur),
  count(*) FILTER (id_capteur IS NOT NULL AND id_capteur NOT IN (SELECT id_capteur FROM capteur WHERE id_capteur IS NOT NULL)), NULL FROM mesure
