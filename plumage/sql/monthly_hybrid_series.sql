WITH {scoped_records},
m AS (
    SELECT CAST(date_trunc('month', OBSERVATION_DATE) AS DATE) AS month, count(*) AS records,
           count(*) FILTER (WHERE CATEGORY = 'hybrid') AS hybrid_records
    FROM scoped WHERE CATEGORY IN ('species', 'issf', 'hybrid', 'intergrade', 'form', 'domestic')
    GROUP BY 1
)
SELECT month, CAST(records AS BIGINT) AS records, CAST(hybrid_records AS BIGINT) AS hybrid_records,
       CAST(sum(hybrid_records) OVER (ORDER BY month) AS BIGINT) AS cumulative_hybrid
FROM m
