SELECT COMMON_NAME, SCIENTIFIC_NAME, CAST(count(*) AS INTEGER) AS obs FROM flat_records
WHERE CATEGORY = 'hybrid' GROUP BY ALL
ORDER BY obs, COMMON_NAME NULLS FIRST, SCIENTIFIC_NAME NULLS FIRST
