WITH {scoped_records}
SELECT STATE_PROVINCE, CAST(year(OBSERVATION_DATE) AS INTEGER) AS year, SCIENTIFIC_NAME, CAST(count(*) AS BIGINT) AS obs
FROM scoped WHERE CATEGORY = 'hybrid' GROUP BY ALL
