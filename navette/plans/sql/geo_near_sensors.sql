-- Sensors within 200 m of each stop (brute force over all pairs), nearest first.
WITH pairs AS (
  SELECT a.id_arret, c.id_capteur,
         2 * 6371008.8 * ASIN(SQRT(LEAST(1.0,
           POW(SIN(RADIANS(c.latitude - a.latitude) / 2), 2)
           + COS(RADIANS(a.latitude)) * COS(RADIANS(c.latitude))
             * POW(SIN(RADIANS(c.longitude - a.longitude) / 2), 2)))) AS distance_m
  FROM arret a, (SELECT id_capteur, id_arret, type_capteur, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM capteur) c
  WHERE a.id_arret IS NOT NULL AND c.id_capteur IS NOT NULL
    AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL AND NOT isnan(a.latitude) AND NOT isnan(a.longitude)
    AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL
)
SELECT id_arret, id_capteur, distance_m,
       CAST(ROW_NUMBER() OVER (PARTITION BY id_arret ORDER BY distance_m, id_capteur) AS INTEGER) AS rang
FROM pairs WHERE distance_m <= 200
