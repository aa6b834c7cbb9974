WITH cells AS (
    SELECT (least(floor((LATITUDE + 90) * 2), 359) + 0.5) / 2 - 90 AS latitude, (floor((LONGITUDE + 180) * 2) % 720 + 0.5) / 2 - 180 AS longitude,
           count(*) AS outings, count(*) FILTER (len(hybrids) > 0) AS with_hybrid
    FROM ({statement:hybrid_detection_table})
    WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 AND NOT (LATITUDE = 0 AND LONGITUDE = 0)
    GROUP BY ALL
),
pairs AS (
    SELECT a.*, b.outings AS n, b.with_hybrid AS h,
           2 * 6371 * asin(sqrt(least(1.0, power(sin(radians(a.latitude - b.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * power(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS km
    FROM cells a CROSS JOIN cells b
)
SELECT latitude, longitude, outings, with_hybrid, sum(h * exp(-power(km / 50, 2) / 2)) / sum(n * exp(-power(km / 50, 2) / 2)) AS smoothed_rate
FROM pairs WHERE km <= 150 GROUP BY ALL
