WITH names AS (SELECT DISTINCT string_split(SCIENTIFIC_NAME, ' ') AS w FROM flat_records WHERE CATEGORY = 'hybrid'),
both_parents AS (
    SELECT CASE WHEN len(w) >= 2 THEN w[1] || ' ' || w[2] END AS species FROM names
    UNION ALL
    SELECT CASE WHEN len(w) >= 5 THEN w[4] || ' ' || w[5] WHEN len(w) = 4 THEN w[1] || ' ' || w[4] END FROM names
),
plist AS (
    SELECT DISTINCT species FROM both_parents
    WHERE species IS NOT NULL
      AND species NOT IN ('Anser sp.', 'cyanoptera (F1', 'cyanoptera (F2', 'type) x', 'cygnoides (Domestic', 'Selasphorus sp.')
)
SELECT COMMON_NAME, SCIENTIFIC_NAME, CAST(count(*) AS BIGINT) AS N FROM flat_records
WHERE SCIENTIFIC_NAME IN (SELECT species FROM plist)
GROUP BY ALL
