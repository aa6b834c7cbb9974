WITH {scoped_records}
SELECT COMMON_NAME, SCIENTIFIC_NAME, CATEGORY, CAST(count(*) AS BIGINT) AS N FROM scoped GROUP BY ALL
