WITH {scoped_records},
summary AS (
    SELECT COMMON_NAME, SCIENTIFIC_NAME, count(*) AS obs,
           row_number() OVER (ORDER BY count(*), COMMON_NAME NULLS FIRST, SCIENTIFIC_NAME NULLS FIRST) AS pos
    FROM scoped WHERE CATEGORY = 'hybrid' GROUP BY COMMON_NAME, SCIENTIFIC_NAME
)
SELECT CAST(row_number() OVER (ORDER BY min(pos)) AS INTEGER) AS position, COMMON_NAME,
       CAST(sum(obs) AS BIGINT) AS obs
FROM summary GROUP BY COMMON_NAME
