WITH s AS (SELECT Country, CAST(count(*) AS BIGINT) AS sites FROM sites GROUP BY Country),
v AS (SELECT si.Country, CAST(count(*) AS BIGINT) AS visits FROM sites si JOIN checklists c ON c.LOCALITY_ID = si.LOCALITY_ID GROUP BY si.Country),
r AS (
    SELECT si.Country, CAST(count(*) AS BIGINT) AS records
    FROM sites si JOIN checklists c ON c.LOCALITY_ID = si.LOCALITY_ID
    JOIN samples sa ON sa.SAMPLING_EVENT_IDENTIFIER = c.SAMPLING_EVENT_IDENTIFIER
    GROUP BY si.Country
)
SELECT s.Country, s.sites, coalesce(v.visits, 0) AS visits, coalesce(r.records, 0) AS records
FROM s LEFT JOIN v ON v.Country IS NOT DISTINCT FROM s.Country LEFT JOIN r ON r.Country IS NOT DISTINCT FROM s.Country
