WITH {scoped_records},
h AS (SELECT SCIENTIFIC_NAME, count(*) AS obs, string_split(SCIENTIFIC_NAME, ' ') AS w FROM scoped WHERE CATEGORY = 'hybrid' GROUP BY SCIENTIFIC_NAME),
k AS (
    SELECT SCIENTIFIC_NAME, obs,
           CASE WHEN len(w) >= 2 THEN w[1] || ' ' || w[2] END AS parent_1,
           CASE WHEN len(w) >= 5 THEN w[4] || ' ' || w[5] WHEN len(w) = 4 THEN w[1] || ' ' || w[4] END AS parent_2
    FROM h
),
n AS (SELECT SCIENTIFIC_NAME, count(*) AS N FROM scoped WHERE SCIENTIFIC_NAME IS NOT NULL GROUP BY 1)
SELECT k.SCIENTIFIC_NAME, CAST(k.obs AS BIGINT) AS obs, k.parent_1, k.parent_2,
       CAST(coalesce(n1.N, 0) AS BIGINT) AS parent_1_records, CAST(coalesce(n2.N, 0) AS BIGINT) AS parent_2_records
FROM k LEFT JOIN n n1 ON n1.SCIENTIFIC_NAME = k.parent_1 LEFT JOIN n n2 ON n2.SCIENTIFIC_NAME = k.parent_2
