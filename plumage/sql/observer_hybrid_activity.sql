WITH {scoped_records}
SELECT OBSERVER_ID, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE CATEGORY = 'hybrid') AS BIGINT) AS hybrid_records,
       CAST(count(DISTINCT CASE WHEN CATEGORY = 'hybrid' THEN SCIENTIFIC_NAME END) AS BIGINT) AS hybrids
FROM scoped GROUP BY OBSERVER_ID
HAVING count(*) FILTER (WHERE CATEGORY = 'hybrid') > 0
