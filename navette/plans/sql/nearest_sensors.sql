-- The five nearest sensors of each stop (brute force over all pairs), however far away.
WITH stops AS (
  SELECT id_arret, latitude AS lat, longitude AS lon FROM arret
  WHERE id_arret IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
), sensors AS (
  SELECT id_capteur, latitude AS lat, longitude AS lon FROM capteur
  WHERE id_capteur IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
), pairs AS (
  SELECT id_arret, id_capteur,
         MIN(2 * 6371008.8 * ASIN(SQRT(LEAST(1.0,
           POW(SIN(RADIANS(c.lat - a.lat) / 2), 2)
           + COS(RADIANS(a.lat)) * COS(RADIANS(c.lat)) * POW(SIN(RADIANS(c.lon - a.lon) / 2), 2))))) AS distance_m
  FROM stops a, sensors c
  GROUP BY id_arret, id_capteur
)
SELECT id_arret, id_capteur, distance_m,
       CAST(ROW_NUMBER() OVER (PARTITION BY id_arret ORDER BY distance_m, id_capteur) AS INTEGER) AS rang
FROM pairs
QUALIFY rang <= 5
