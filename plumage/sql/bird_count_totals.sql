WITH {scoped_records}
SELECT COMMON_NAME, SCIENTIFIC_NAME, CAST(count(*) AS BIGINT) AS records,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(OBSERVATION_COUNT, '[0-9]+') THEN CAST(OBSERVATION_COUNT AS BIGINT) END), 0) AS BIGINT) AS birds,
       CAST(count(*) FILTER (WHERE OBSERVATION_COUNT = 'X') AS BIGINT) AS present_only
FROM scoped GROUP BY ALL
