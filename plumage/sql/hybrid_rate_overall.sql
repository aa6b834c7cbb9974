WITH {scoped_records}
SELECT CAST(count(*) FILTER (WHERE CATEGORY = 'hybrid') AS BIGINT) AS hybrid_records,
       CAST(count(*) FILTER (WHERE CATEGORY IN ('species', 'issf', 'hybrid', 'intergrade', 'form', 'domestic')) AS BIGINT) AS total,
       CASE WHEN count(*) FILTER (WHERE CATEGORY IN ('species', 'issf', 'hybrid', 'intergrade', 'form', 'domestic')) > 0
            THEN count(*) FILTER (WHERE CATEGORY = 'hybrid') / count(*) FILTER (WHERE CATEGORY IN ('species', 'issf', 'hybrid', 'intergrade', 'form', 'domestic')) END AS rate
FROM scoped
