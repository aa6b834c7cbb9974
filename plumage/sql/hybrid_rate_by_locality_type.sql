WITH {scoped_records}
SELECT LOCALITY_TYPE,
       CAST(count(*) FILTER (WHERE CATEGORY = 'hybrid') AS BIGINT) AS hybrid_records,
       CAST(count(*) AS BIGINT) AS total,
       count(*) FILTER (WHERE CATEGORY = 'hybrid') / count(*) AS rate
FROM scoped WHERE CATEGORY IN ('species', 'issf', 'hybrid', 'intergrade', 'form', 'domestic')
GROUP BY LOCALITY_TYPE
