WITH RECURSIVE {scoped_records},
places AS (
    SELECT DISTINCT SCIENTIFIC_NAME, LOCALITY_ID AS site, LATITUDE AS lat, LONGITUDE AS lon FROM scoped
    WHERE CATEGORY = 'hybrid' AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 AND NOT (LATITUDE = 0 AND LONGITUDE = 0)
),
near AS (
    SELECT a.SCIENTIFIC_NAME, a.site AS a, b.site AS b,
           2 * 6371 * asin(sqrt(least(1.0, power(sin(radians(a.lat - b.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(a.lon - b.lon) / 2), 2)))) AS km
    FROM places a JOIN places b ON a.SCIENTIFIC_NAME = b.SCIENTIFIC_NAME
    WHERE km <= 100
),
core AS (SELECT SCIENTIFIC_NAME, a AS site FROM near GROUP BY ALL HAVING count(DISTINCT b) >= 4),
links AS (
    SELECT n.* FROM near n
    JOIN core c ON c.SCIENTIFIC_NAME = n.SCIENTIFIC_NAME AND c.site = n.a
    JOIN core d ON d.SCIENTIFIC_NAME = n.SCIENTIFIC_NAME AND d.site = n.b
),
reach(SCIENTIFIC_NAME, a, b) AS (
    SELECT SCIENTIFIC_NAME, a, b FROM links
    UNION
    SELECT r.SCIENTIFIC_NAME, r.a, l.b FROM reach r JOIN links l ON l.SCIENTIFIC_NAME = r.SCIENTIFIC_NAME AND l.a = r.b
),
zones AS (SELECT SCIENTIFIC_NAME, a AS site, min(b) AS zone FROM reach GROUP BY ALL),
-- The nearest core site of a core site is itself, or one at the same place and so of the same zone.
joined AS (
    SELECT n.SCIENTIFIC_NAME, n.a AS site, arg_min(z.zone, (n.km, n.b)) AS zone
    FROM near n JOIN zones z ON z.SCIENTIFIC_NAME = n.SCIENTIFIC_NAME AND z.site = n.b GROUP BY ALL
)
SELECT p.SCIENTIFIC_NAME, p.site AS LOCALITY_ID, c.site IS NOT NULL AS core, j.zone
FROM (SELECT DISTINCT SCIENTIFIC_NAME, site FROM places) p
LEFT JOIN core c ON c.SCIENTIFIC_NAME = p.SCIENTIFIC_NAME AND c.site = p.site
LEFT JOIN joined j ON j.SCIENTIFIC_NAME = p.SCIENTIFIC_NAME AND j.site = p.site
