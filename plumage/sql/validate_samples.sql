SELECT s.GLOBAL_UNIQUE_IDENTIFIER, s.SAMPLING_EVENT_IDENTIFIER, s.TAXONOMIC_ORDER, s.OBSERVATION_COUNT, s.LAST_EDITED_DATE,
       CASE WHEN s.TAXONOMIC_ORDER IS NULL THEN 'null_taxon'
            WHEN NOT EXISTS (SELECT 1 FROM species sp WHERE sp.TAXONOMIC_ORDER = s.TAXONOMIC_ORDER) THEN 'unknown_taxon'
            WHEN NOT EXISTS (SELECT 1 FROM checklists c WHERE c.SAMPLING_EVENT_IDENTIFIER = s.SAMPLING_EVENT_IDENTIFIER) THEN 'orphan_visit'
            WHEN s.OBSERVATION_COUNT IS NULL OR NOT (s.OBSERVATION_COUNT = 'X' OR regexp_full_match(s.OBSERVATION_COUNT, '[0-9]+')) THEN 'bad_count'
       END AS reason
FROM samples s
WHERE reason IS NOT NULL
