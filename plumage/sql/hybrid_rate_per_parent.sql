WITH {scoped_records},
h AS (SELECT SCIENTIFIC_NAME, count(*) AS obs, string_split(SCIENTIFIC_NAME, ' ') AS w FROM scoped WHERE CATEGORY = 'hybrid' GROUP BY SCIENTIFIC_NAME),
k AS (
    SELECT SCIENTIFIC_NAME, obs,
           CASE WHEN len(w) >= 2 THEN w[1] || ' ' || w[2] END AS parent_1,
           CASE WHEN len(w) >= 5 THEN w[4] || ' ' || w[5] WHEN len(w) = 4 THEN w[1] || ' ' || w[4] END AS parent_2
    FROM h
),
credit AS (
    SELECT parent_1 AS parent, obs FROM k
    UNION ALL
    SELECT parent_2, obs FROM k WHERE parent_2 IS DISTINCT FROM parent_1
),
per AS (
    SELECT parent, sum(obs) AS hybrid_records FROM credit
    WHERE parent IS NOT NULL
      AND parent NOT IN ('Anser sp.', 'cyanoptera (F1', 'cyanoptera (F2', 'type) x', 'cygnoides (Domestic', 'Selasphorus sp.')
    GROUP BY parent
),
n AS (SELECT SCIENTIFIC_NAME, count(*) AS N FROM scoped WHERE SCIENTIFIC_NAME IS NOT NULL GROUP BY 1)
SELECT per.parent, CAST(per.hybrid_records AS BIGINT) AS hybrid_records, CAST(n.N AS BIGINT) AS N,
       per.hybrid_records / n.N AS rate
FROM per JOIN n ON n.SCIENTIFIC_NAME = per.parent
