WITH {scoped_records}
SELECT SCIENTIFIC_NAME, min(OBSERVATION_DATE) AS first_date, max(OBSERVATION_DATE) AS last_date,
       CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT SAMPLING_EVENT_IDENTIFIER) AS BIGINT) AS checklists,
       CAST(count(DISTINCT LOCALITY_ID) AS BIGINT) AS sites, CAST(count(DISTINCT OBSERVER_ID) AS BIGINT) AS observers
FROM scoped WHERE CATEGORY = 'hybrid' GROUP BY SCIENTIFIC_NAME
