WITH v AS (SELECT DISTINCT SAMPLING_EVENT_IDENTIFIER, GROUP_IDENTIFIER, LOCALITY_ID, OBSERVATION_DATE FROM checklists WHERE GROUP_IDENTIFIER IS NOT NULL)
SELECT GROUP_IDENTIFIER, CAST(count(DISTINCT SAMPLING_EVENT_IDENTIFIER) AS BIGINT) AS visits,
       CAST(count(DISTINCT LOCALITY_ID) AS BIGINT) AS sites, CAST(count(DISTINCT OBSERVATION_DATE) AS BIGINT) AS dates,
       count(DISTINCT LOCALITY_ID) <= 1 AND count(DISTINCT OBSERVATION_DATE) <= 1 AS consistent
FROM v GROUP BY GROUP_IDENTIFIER
