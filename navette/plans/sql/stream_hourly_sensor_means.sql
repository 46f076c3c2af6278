-- Hourly count and mean of readings per sensor, without those over four days behind an earlier row.
WITH numbered AS (
  SELECT row_number() OVER () AS n, id_mesure, id_capteur, horodatage, unite, CASE WHEN isnan(valeur) THEN NULL ELSE valeur END AS valeur,
         CASE WHEN regexp_full_match(horodatage, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(horodatage AS TIMESTAMP) END AS moment
  FROM mesure),
followed AS (
  SELECT *, max(moment) OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM numbered WHERE id_capteur IS NOT NULL AND moment IS NOT NULL),
kept AS (
  SELECT DISTINCT id_mesure, id_capteur, horodatage, valeur, unite, moment
  FROM followed WHERE latest IS NULL OR moment >= latest - INTERVAL 4 DAYS)
SELECT id_capteur, date_trunc('hour', moment) AS heure, CAST(count(valeur) AS BIGINT) AS nb, avg(valeur) AS moyenne
FROM kept GROUP BY ALL
