WITH {scoped_records},
visits AS (
    SELECT DISTINCT SAMPLING_EVENT_IDENTIFIER, STATE_PROVINCE, year(OBSERVATION_DATE) AS year
    FROM scoped WHERE ALL_SPECIES_REPORTED = 1
),
hv AS (SELECT DISTINCT SAMPLING_EVENT_IDENTIFIER FROM scoped WHERE CATEGORY = 'hybrid')
SELECT STATE_PROVINCE, CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS checklists,
       CAST(count(hv.SAMPLING_EVENT_IDENTIFIER) AS BIGINT) AS with_hybrid,
       count(hv.SAMPLING_EVENT_IDENTIFIER) / count(*) AS frequency
FROM visits v LEFT JOIN hv USING (SAMPLING_EVENT_IDENTIFIER)
GROUP BY STATE_PROVINCE, year
