WITH {scoped_records},
h AS (SELECT SCIENTIFIC_NAME, count(*) AS obs FROM scoped WHERE CATEGORY = 'hybrid' GROUP BY SCIENTIFIC_NAME),
c AS (SELECT obs, trim(regexp_replace(SCIENTIFIC_NAME, '\([^)]*\)?', '', 'g')) AS clean FROM h),
parts AS (
    SELECT obs, clean, strpos(clean, ' x ') AS x_at,
           trim(substr(clean, 1, strpos(clean, ' x ') - 1)) AS l, trim(substr(clean, strpos(clean, ' x ') + 3)) AS r
    FROM c
),
split AS (
    SELECT obs,
           CASE WHEN x_at > 0 THEN l ELSE clean END AS p1,
           CASE WHEN x_at > 0 THEN (CASE WHEN strpos(r, ' ') > 0 THEN r ELSE split_part(l, ' ', 1) || ' ' || r END) END AS p2
    FROM parts
)
SELECT CASE WHEN p2 IS NULL THEN p1 ELSE least(p1, p2) END AS parent_a,
       CASE WHEN p2 IS NULL THEN NULL ELSE greatest(p1, p2) END AS parent_b,
       CAST(count(*) AS BIGINT) AS names,
       CAST(sum(obs) AS BIGINT) AS obs
FROM split
GROUP BY 1, 2
