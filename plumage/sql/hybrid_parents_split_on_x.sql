WITH {scoped_records},
h AS (SELECT DISTINCT SCIENTIFIC_NAME FROM scoped WHERE CATEGORY = 'hybrid'),
c AS (SELECT SCIENTIFIC_NAME, trim(regexp_replace(SCIENTIFIC_NAME, '\([^)]*\)?', '', 'g')) AS clean FROM h),
s AS (
    SELECT SCIENTIFIC_NAME, clean, strpos(clean, ' x ') AS x_at FROM c
),
parts AS (
    SELECT SCIENTIFIC_NAME, clean, x_at,
           trim(substr(clean, 1, x_at - 1)) AS l, trim(substr(clean, x_at + 3)) AS r
    FROM s
)
SELECT SCIENTIFIC_NAME,
       CASE WHEN x_at > 0 THEN l ELSE clean END AS parent_1,
       CASE WHEN x_at > 0 THEN (CASE WHEN strpos(r, ' ') > 0 THEN r ELSE split_part(l, ' ', 1) || ' ' || r END) END AS parent_2
FROM parts
