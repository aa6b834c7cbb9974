WITH {scoped_records},
per AS (
    SELECT LOCALITY_ID, count(*) AS obs, count(DISTINCT SCIENTIFIC_NAME) AS hybrids
    FROM scoped WHERE CATEGORY = 'hybrid' GROUP BY LOCALITY_ID
),
ranked AS (SELECT *, row_number() OVER (ORDER BY obs DESC, LOCALITY_ID NULLS FIRST) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, LOCALITY_ID, CAST(obs AS BIGINT) AS obs, CAST(hybrids AS BIGINT) AS hybrids
FROM ranked WHERE rank <= 10
