-- Scheduled calls per stop, as a multiset of (id_arret, heure_prevue, passagers_estimes, vehicle fields).
WITH v AS (
  SELECT DISTINCT ON (id_vehicule) id_vehicule, type_vehicule, immatriculation, id_ligne
  FROM vehicule WHERE id_vehicule IS NOT NULL
  ORDER BY id_vehicule, type_vehicule NULLS FIRST, immatriculation NULLS FIRST, id_ligne NULLS FIRST
)
SELECT h.id_arret, CASE WHEN regexp_full_match(h.heure_prevue, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(h.heure_prevue AS TIMESTAMP) END AS heure_prevue, h.passagers_estimes,
       h.id_vehicule, v.type_vehicule, v.immatriculation, v.id_ligne AS id_ligne_officielle
FROM horaire h LEFT JOIN v ON v.id_vehicule = h.id_vehicule
WHERE h.id_arret IS NOT NULL
