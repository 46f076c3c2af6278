-- Readings nested in sensor documents, one row per element with its position.
WITH types AS (SELECT id_capteur, MIN(type_capteur) AS t FROM capteur WHERE id_capteur IS NOT NULL GROUP BY id_capteur),
r AS (
  SELECT m.id_capteur, m.id_mesure, CASE WHEN regexp_full_match(m.horodatage, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(m.horodatage AS TIMESTAMP) END AS horodatage, m.valeur,
         COALESCE(m.unite, CASE WHEN lower(t.t) LIKE '%bruit%' THEN 'dB' WHEN lower(t.t) LIKE '%temp%' THEN '°C'
                                WHEN lower(t.t) LIKE '%co2%' THEN 'ppm' END) AS unite
  FROM (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) m JOIN types t ON t.id_capteur = m.id_capteur
)
SELECT id_capteur,
       CAST(ROW_NUMBER() OVER (PARTITION BY id_capteur ORDER BY id_mesure NULLS FIRST, horodatage NULLS FIRST,
            valeur NULLS FIRST, unite NULLS FIRST) - 1 AS INTEGER) AS pos,
       id_mesure, horodatage, valeur, unite
FROM r
