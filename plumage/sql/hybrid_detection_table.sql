WITH complete AS (
    SELECT DISTINCT coalesce(GROUP_IDENTIFIER, SAMPLING_EVENT_IDENTIFIER) AS outing, SAMPLING_EVENT_IDENTIFIER, c.LOCALITY_ID,
           STATE_PROVINCE, LATITUDE, LONGITUDE, OBSERVATION_DATE, TIME_OBSERVATIONS_STARTED, OBSERVER_ID, PROTOCOL_TYPE,
           DURATION_MINUTES, EFFORT_DISTANCE_KM, NUMBER_OBSERVERS
    FROM checklists c JOIN sites s ON s.LOCALITY_ID = c.LOCALITY_ID
    WHERE ALL_SPECIES_REPORTED = 1 AND OBSERVATION_DATE > DATE '2010-01-01' AND Country = 'United States'
),
latest AS (
    SELECT DISTINCT GLOBAL_UNIQUE_IDENTIFIER, SAMPLING_EVENT_IDENTIFIER, TAXONOMIC_ORDER FROM samples
    QUALIFY LAST_EDITED_DATE = max(LAST_EDITED_DATE) OVER (PARTITION BY GLOBAL_UNIQUE_IDENTIFIER)
),
found AS (
    SELECT outing, list_sort(list(DISTINCT SCIENTIFIC_NAME)) AS hybrids
    FROM complete JOIN latest USING (SAMPLING_EVENT_IDENTIFIER) JOIN species USING (TAXONOMIC_ORDER)
    WHERE CATEGORY = 'hybrid' GROUP BY outing
)
SELECT outing, visits, complete.* EXCLUDE (outing), coalesce(hybrids, []) AS hybrids
FROM complete
JOIN (SELECT outing, count(DISTINCT SAMPLING_EVENT_IDENTIFIER) AS visits, min(SAMPLING_EVENT_IDENTIFIER) AS SAMPLING_EVENT_IDENTIFIER
      FROM complete GROUP BY outing) USING (outing, SAMPLING_EVENT_IDENTIFIER)
LEFT JOIN found USING (outing)
