scoped AS (
    SELECT c.SAMPLING_EVENT_IDENTIFIER, sp.COMMON_NAME, sp.SCIENTIFIC_NAME, s.OBSERVATION_COUNT,
           si.STATE_PROVINCE, si.LOCALITY_ID, si.LOCALITY_TYPE, si.LATITUDE, si.LONGITUDE,
           c.OBSERVATION_DATE, sp.CATEGORY, c.TIME_OBSERVATIONS_STARTED, c.OBSERVER_ID,
           c.PROTOCOL_TYPE, c.DURATION_MINUTES, c.EFFORT_DISTANCE_KM, c.EFFORT_AREA_HA,
           c.NUMBER_OBSERVERS, c.ALL_SPECIES_REPORTED, c.GROUP_IDENTIFIER,
           s.TAXONOMIC_ORDER, s.GLOBAL_UNIQUE_IDENTIFIER, s.APPROVED, s.LAST_EDITED_DATE AS RECORD_EDITED
    FROM sites si
    JOIN checklists c ON c.LOCALITY_ID = si.LOCALITY_ID
    LEFT JOIN samples s ON s.SAMPLING_EVENT_IDENTIFIER = c.SAMPLING_EVENT_IDENTIFIER
    LEFT JOIN species sp ON sp.TAXONOMIC_ORDER = s.TAXONOMIC_ORDER
    WHERE si.Country = 'United States' AND c.OBSERVATION_DATE > DATE '2010-01-01'
)
