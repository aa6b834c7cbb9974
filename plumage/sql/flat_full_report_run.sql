SELECT 'summary' AS report, CAST(count(*) AS BIGINT) AS rows, CAST(coalesce(sum(obs), 0) AS BIGINT) AS total
FROM ({statement:flat_hybrid_summary})
UNION ALL
SELECT 'species_key', CAST(count(*) AS BIGINT), CAST(NULL AS BIGINT) FROM ({statement:flat_species_key})
UNION ALL
SELECT 'number_obs_species', CAST(count(*) AS BIGINT), CAST(coalesce(sum(N), 0) AS BIGINT) FROM ({statement:flat_parent_counts})
UNION ALL
SELECT 'family_summary', CAST(count(*) AS BIGINT), CAST(coalesce(sum(total_obs), 0) AS BIGINT) FROM ({statement:flat_family_summary})
