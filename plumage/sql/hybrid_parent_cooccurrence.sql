WITH {scoped_records},
hv AS (SELECT DISTINCT SAMPLING_EVENT_IDENTIFIER, SCIENTIFIC_NAME FROM scoped WHERE CATEGORY = 'hybrid'),
k AS (
    SELECT DISTINCT SCIENTIFIC_NAME,
           CASE WHEN len(w) >= 2 THEN w[1] || ' ' || w[2] END AS parent_1,
           CASE WHEN len(w) >= 5 THEN w[4] || ' ' || w[5] WHEN len(w) = 4 THEN w[1] || ' ' || w[4] END AS parent_2
    FROM (SELECT DISTINCT SCIENTIFIC_NAME, string_split(SCIENTIFIC_NAME, ' ') AS w FROM hv)
),
seen AS (SELECT DISTINCT SAMPLING_EVENT_IDENTIFIER, SCIENTIFIC_NAME FROM scoped WHERE SCIENTIFIC_NAME IS NOT NULL)
SELECT k.SCIENTIFIC_NAME, k.parent_1, k.parent_2, CAST(count(*) AS BIGINT) AS checklists,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM seen WHERE seen.SAMPLING_EVENT_IDENTIFIER = hv.SAMPLING_EVENT_IDENTIFIER AND seen.SCIENTIFIC_NAME = k.parent_1)) AS BIGINT) AS with_parent_1,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM seen WHERE seen.SAMPLING_EVENT_IDENTIFIER = hv.SAMPLING_EVENT_IDENTIFIER AND seen.SCIENTIFIC_NAME = k.parent_2)) AS BIGINT) AS with_parent_2
FROM hv JOIN k ON hv.SCIENTIFIC_NAME = k.SCIENTIFIC_NAME
GROUP BY 1, 2, 3
