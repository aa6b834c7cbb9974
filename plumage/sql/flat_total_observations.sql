SELECT CAST(count(*) AS BIGINT) AS total FROM flat_records
WHERE CATEGORY IN ('species', 'issf', 'hybrid', 'intergrade', 'form', 'domestic')
