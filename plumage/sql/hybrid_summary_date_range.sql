SELECT sp.COMMON_NAME, sp.SCIENTIFIC_NAME, CAST(count(*) AS BIGINT) AS obs
FROM sites si
JOIN checklists c ON c.LOCALITY_ID = si.LOCALITY_ID
LEFT JOIN samples s ON s.SAMPLING_EVENT_IDENTIFIER = c.SAMPLING_EVENT_IDENTIFIER
LEFT JOIN species sp ON sp.TAXONOMIC_ORDER = s.TAXONOMIC_ORDER
WHERE si.Country = 'United States' AND c.OBSERVATION_DATE > DATE '2010-01-01'
  AND c.OBSERVATION_DATE <= DATE '2018-12-31' AND sp.CATEGORY = 'hybrid'
GROUP BY ALL
