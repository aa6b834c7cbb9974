WITH names AS (SELECT DISTINCT SCIENTIFIC_NAME, string_split(SCIENTIFIC_NAME, ' ') AS w FROM flat_records WHERE CATEGORY = 'hybrid')
SELECT SCIENTIFIC_NAME,
       CASE WHEN len(w) >= 2 THEN w[1] || ' ' || w[2] END AS parent_1,
       CASE WHEN len(w) >= 5 THEN w[4] || ' ' || w[5] WHEN len(w) = 4 THEN w[1] || ' ' || w[4] END AS parent_2
FROM names
