SELECT c.SAMPLING_EVENT_IDENTIFIER, c.LOCALITY_ID, c.OBSERVATION_DATE,
       CASE WHEN c.OBSERVATION_DATE IS NULL THEN 'null_date'
            WHEN NOT EXISTS (SELECT 1 FROM sites si WHERE si.LOCALITY_ID = c.LOCALITY_ID) THEN 'orphan_site'
            WHEN c.TIME_OBSERVATIONS_STARTED IS NOT NULL
                 AND NOT regexp_full_match(c.TIME_OBSERVATIONS_STARTED, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'bad_time'
       END AS reason
FROM checklists c
WHERE reason IS NOT NULL
