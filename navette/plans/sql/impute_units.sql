-- Each reading's unit, a missing one inferred from its sensor's type.
WITH types AS (
  SELECT id_capteur, MIN(type_capteur) AS type_capteur FROM capteur
  WHERE id_capteur IS NOT NULL GROUP BY id_capteur
)
SELECT m.id_mesure,
       COALESCE(m.unite,
         CASE WHEN lower(t.type_capteur) LIKE '%bruit%' THEN 'dB'
              WHEN lower(t.type_capteur) LIKE '%temp%' THEN '°C'
              WHEN lower(t.type_capteur) LIKE '%co2%' THEN 'ppm' END) AS unite
FROM mesure m LEFT JOIN types t ON t.id_capteur = m.id_capteur
