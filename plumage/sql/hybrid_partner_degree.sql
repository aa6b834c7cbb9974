WITH {scoped_records},
h AS (SELECT SCIENTIFIC_NAME, count(*) AS obs, string_split(SCIENTIFIC_NAME, ' ') AS w FROM scoped WHERE CATEGORY = 'hybrid' GROUP BY SCIENTIFIC_NAME),
k AS (
    SELECT obs,
           CASE WHEN len(w) >= 2 THEN w[1] || ' ' || w[2] END AS p1,
           CASE WHEN len(w) >= 5 THEN w[4] || ' ' || w[5] WHEN len(w) = 4 THEN w[1] || ' ' || w[4] END AS p2
    FROM h
),
pairs AS (
    SELECT * FROM k
    WHERE p1 IS NOT NULL AND p2 IS NOT NULL AND p1 <> p2
      AND p1 NOT IN ('Anser sp.', 'cyanoptera (F1', 'cyanoptera (F2', 'type) x', 'cygnoides (Domestic', 'Selasphorus sp.')
      AND p2 NOT IN ('Anser sp.', 'cyanoptera (F1', 'cyanoptera (F2', 'type) x', 'cygnoides (Domestic', 'Selasphorus sp.')
),
e AS (SELECT p1 AS species, p2 AS other, obs FROM pairs UNION ALL SELECT p2, p1, obs FROM pairs)
SELECT species, CAST(count(DISTINCT other) AS BIGINT) AS partners, CAST(sum(obs) AS BIGINT) AS hybrid_records
FROM e GROUP BY species
