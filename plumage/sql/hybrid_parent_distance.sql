WITH {scoped_records},
places AS (
    SELECT DISTINCT LOCALITY_ID, LATITUDE, LONGITUDE, SCIENTIFIC_NAME FROM scoped
    WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180
),
hybrids AS (
    SELECT *, CASE WHEN len(w) >= 2 THEN w[1] || ' ' || w[2] END AS parent_1,
           CASE WHEN len(w) >= 5 THEN w[4] || ' ' || w[5] WHEN len(w) = 4 THEN w[1] || ' ' || w[4] END AS parent_2
    FROM (SELECT DISTINCT LOCALITY_ID, LATITUDE, LONGITUDE, SCIENTIFIC_NAME, string_split(SCIENTIFIC_NAME, ' ') AS w
          FROM scoped WHERE CATEGORY = 'hybrid' AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180)
),
near AS (
    SELECT h.LOCALITY_ID, h.SCIENTIFIC_NAME, p.SCIENTIFIC_NAME AS parent,
           min(2 * 6371 * asin(sqrt(least(1.0, power(sin(radians(h.LATITUDE - p.LATITUDE) / 2), 2)
               + cos(radians(h.LATITUDE)) * cos(radians(p.LATITUDE)) * power(sin(radians(h.LONGITUDE - p.LONGITUDE) / 2), 2))))) AS km
    FROM hybrids h JOIN places p ON p.SCIENTIFIC_NAME IN (h.parent_1, h.parent_2)
    GROUP BY ALL
)
SELECT h.LOCALITY_ID, h.SCIENTIFIC_NAME, h.parent_1, h.parent_2, a.km AS distance_1_km, b.km AS distance_2_km
FROM hybrids h
LEFT JOIN near a ON a.LOCALITY_ID = h.LOCALITY_ID AND a.SCIENTIFIC_NAME = h.SCIENTIFIC_NAME AND a.parent = h.parent_1
LEFT JOIN near b ON b.LOCALITY_ID = h.LOCALITY_ID AND b.SCIENTIFIC_NAME = h.SCIENTIFIC_NAME AND b.parent = h.parent_2
