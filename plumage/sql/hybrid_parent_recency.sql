WITH {scoped_records},
hybrids AS (
    SELECT *, CASE WHEN len(w) >= 2 THEN w[1] || ' ' || w[2] END AS parent_1,
           CASE WHEN len(w) >= 5 THEN w[4] || ' ' || w[5] WHEN len(w) = 4 THEN w[1] || ' ' || w[4] END AS parent_2
    FROM (SELECT DISTINCT LOCALITY_ID, OBSERVATION_DATE, SCIENTIFIC_NAME, string_split(SCIENTIFIC_NAME, ' ') AS w
          FROM scoped WHERE CATEGORY = 'hybrid')
),
seen AS (SELECT DISTINCT LOCALITY_ID, OBSERVATION_DATE AS day, SCIENTIFIC_NAME AS parent FROM scoped)
SELECT h.LOCALITY_ID, h.OBSERVATION_DATE, h.SCIENTIFIC_NAME, h.parent_1, h.parent_2,
       CAST(min(CASE WHEN s.parent = h.parent_1 THEN h.OBSERVATION_DATE - s.day END) AS INTEGER) AS days_since_1,
       CAST(min(CASE WHEN s.parent = h.parent_2 THEN h.OBSERVATION_DATE - s.day END) AS INTEGER) AS days_since_2
FROM hybrids h
LEFT JOIN seen s ON s.LOCALITY_ID = h.LOCALITY_ID AND s.day <= h.OBSERVATION_DATE AND s.parent IN (h.parent_1, h.parent_2)
GROUP BY ALL
