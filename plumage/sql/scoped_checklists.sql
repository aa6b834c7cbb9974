SELECT c.SAMPLING_EVENT_IDENTIFIER, c.LOCALITY_ID, si.STATE_PROVINCE, c.OBSERVATION_DATE, c.OBSERVER_ID, c.GROUP_IDENTIFIER
FROM sites si JOIN checklists c ON c.LOCALITY_ID = si.LOCALITY_ID
WHERE si.Country = 'United States' AND c.OBSERVATION_DATE > DATE '2010-01-01'
