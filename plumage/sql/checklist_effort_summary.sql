SELECT si.STATE_PROVINCE, CAST(year(c.OBSERVATION_DATE) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(*) FILTER (WHERE c.ALL_SPECIES_REPORTED = 1) AS BIGINT) AS complete,
       CAST(count(DISTINCT c.OBSERVER_ID) AS BIGINT) AS observers,
       CAST(coalesce(sum(c.DURATION_MINUTES), 0) AS BIGINT) AS minutes
FROM sites si JOIN checklists c ON c.LOCALITY_ID = si.LOCALITY_ID
WHERE si.Country = 'United States' AND c.OBSERVATION_DATE > DATE '2010-01-01'
GROUP BY 1, 2
