WITH {scoped_records}
SELECT CAST(count(*) AS BIGINT) AS hybrid_types FROM (SELECT DISTINCT COMMON_NAME FROM scoped WHERE CATEGORY = 'hybrid')
