WITH {scoped_records}
SELECT COMMON_NAME, CAST(count(*) AS BIGINT) AS N FROM scoped
WHERE CATEGORY IN ('species', 'issf', 'hybrid', 'intergrade', 'form', 'domestic')
GROUP BY ALL
