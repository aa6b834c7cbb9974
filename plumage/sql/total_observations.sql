WITH {scoped_records}
SELECT CAST(count(*) AS BIGINT) AS total FROM scoped
WHERE CATEGORY IN ('species', 'issf', 'hybrid', 'intergrade', 'form', 'domestic')
