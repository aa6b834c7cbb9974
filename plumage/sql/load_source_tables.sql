SELECT 'sites' AS "table", CAST(count(*) AS BIGINT) AS rows FROM sites
UNION ALL SELECT 'checklists', CAST(count(*) AS BIGINT) FROM checklists
UNION ALL SELECT 'samples', CAST(count(*) AS BIGINT) FROM samples
UNION ALL SELECT 'species', CAST(count(*) AS BIGINT) FROM species
