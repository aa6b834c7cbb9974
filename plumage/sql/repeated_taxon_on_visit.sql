WITH latest AS (
    SELECT DISTINCT * FROM samples s
    WHERE LAST_EDITED_DATE = (SELECT max(LAST_EDITED_DATE) FROM samples s2 WHERE s2.GLOBAL_UNIQUE_IDENTIFIER = s.GLOBAL_UNIQUE_IDENTIFIER)
)
SELECT SAMPLING_EVENT_IDENTIFIER, TAXONOMIC_ORDER, CAST(count(*) AS BIGINT) AS copies
FROM latest WHERE TAXONOMIC_ORDER IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
