WITH RECURSIVE {scoped_records},
reports AS (
    SELECT DISTINCT SCIENTIFIC_NAME, SAMPLING_EVENT_IDENTIFIER AS visit, LOCALITY_ID AS site, OBSERVATION_DATE AS day, OBSERVER_ID AS observer,
           LATITUDE AS lat, LONGITUDE AS lon,
           coalesce(LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 AND NOT (LATITUDE = 0 AND LONGITUDE = 0), false) AS placed
    FROM scoped WHERE CATEGORY = 'hybrid'
),
links AS (
    SELECT DISTINCT a.SCIENTIFIC_NAME, a.visit AS a, b.visit AS b
    FROM reports a JOIN reports b ON a.SCIENTIFIC_NAME = b.SCIENTIFIC_NAME AND abs(a.day - b.day) <= 14
    WHERE a.site = b.site OR (a.placed AND b.placed AND
          2 * 6371 * asin(sqrt(least(1.0, power(sin(radians(a.lat - b.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(a.lon - b.lon) / 2), 2)))) <= 10)
),
reach(SCIENTIFIC_NAME, a, b) AS (
    SELECT SCIENTIFIC_NAME, a, b FROM links
    UNION
    SELECT r.SCIENTIFIC_NAME, r.a, l.b FROM reach r JOIN links l ON l.SCIENTIFIC_NAME = r.SCIENTIFIC_NAME AND l.a = r.b
),
birds AS (SELECT SCIENTIFIC_NAME, a AS visit, min(b) AS bird FROM reach GROUP BY ALL)
SELECT SCIENTIFIC_NAME, bird, min(day) AS first_date, max(day) AS last_date, count(DISTINCT visit) AS reports,
       count(DISTINCT site) AS sites, count(DISTINCT observer) AS observers
FROM reports JOIN birds USING (SCIENTIFIC_NAME, visit) GROUP BY ALL
