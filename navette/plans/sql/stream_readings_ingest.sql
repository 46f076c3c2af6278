-- Clean readings table after ingesting the whole stream: each distinct raw row once, cleaned.
WITH types AS (SELECT id_capteur, MIN(type_capteur) AS t FROM capteur WHERE id_capteur IS NOT NULL GROUP BY id_capteur)
SELECT r.id_mesure, r.id_capteur, CASE WHEN regexp_full_match(r.horodatage, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(r.horodatage AS TIMESTAMP) END AS horodatage, r.valeur,
       COALESCE(r.unite, CASE WHEN lower(t.t) LIKE '%bruit%' THEN 'dB' WHEN lower(t.t) LIKE '%temp%' THEN '°C'
                              WHEN lower(t.t) LIKE '%co2%' THEN 'ppm' END) AS unite
FROM (SELECT DISTINCT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure) r LEFT JOIN types t ON t.id_capteur = r.id_capteur
