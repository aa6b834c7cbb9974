WITH {scoped_records}
SELECT COMMON_NAME, SCIENTIFIC_NAME, CAST(count(DISTINCT coalesce(GROUP_IDENTIFIER, SAMPLING_EVENT_IDENTIFIER)) AS BIGINT) AS obs
FROM scoped WHERE CATEGORY = 'hybrid' GROUP BY ALL
