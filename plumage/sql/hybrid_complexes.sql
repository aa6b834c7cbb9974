WITH RECURSIVE {scoped_records},
names AS (SELECT DISTINCT string_split(SCIENTIFIC_NAME, ' ') AS w FROM scoped WHERE CATEGORY = 'hybrid'),
k AS (
    SELECT CASE WHEN len(w) >= 2 THEN w[1] || ' ' || w[2] END AS p1,
           CASE WHEN len(w) >= 5 THEN w[4] || ' ' || w[5] WHEN len(w) = 4 THEN w[1] || ' ' || w[4] END AS p2
    FROM names
),
nodes AS (
    SELECT DISTINCT species FROM (SELECT p1 AS species FROM k UNION ALL SELECT p2 FROM k)
    WHERE species IS NOT NULL
      AND species NOT IN ('Anser sp.', 'cyanoptera (F1', 'cyanoptera (F2', 'type) x', 'cygnoides (Domestic', 'Selasphorus sp.')
),
edges AS (
    SELECT p1 AS a, p2 AS b FROM k WHERE p1 IN (SELECT species FROM nodes) AND p2 IN (SELECT species FROM nodes)
    UNION SELECT p2, p1 FROM k WHERE p1 IN (SELECT species FROM nodes) AND p2 IN (SELECT species FROM nodes)
),
reach(a, b) AS (
    SELECT species, species FROM nodes
    UNION
    SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
)
SELECT a AS species, min(b) AS complex, CAST(count(DISTINCT b) AS BIGINT) AS size FROM reach GROUP BY a
