-- Daily mean and count of readings per sensor.
WITH r AS (
  SELECT id_capteur, CASE WHEN regexp_full_match(horodatage, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(horodatage AS TIMESTAMP) END AS ts, valeur FROM (SELECT id_mesure, id_capteur, horodatage, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur, unite FROM mesure)
)
SELECT id_capteur, strftime(ts, '%Y-%m-%d') AS jour,
       CAST(COUNT(valeur) AS BIGINT) AS nb_mesures, CAST(AVG(valeur) AS DOUBLE) AS moyenne
FROM r WHERE id_capteur IS NOT NULL AND ts IS NOT NULL
GROUP BY id_capteur, jour
