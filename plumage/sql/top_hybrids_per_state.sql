WITH {scoped_records},
per AS (SELECT STATE_PROVINCE, SCIENTIFIC_NAME, count(*) AS obs FROM scoped WHERE CATEGORY = 'hybrid' GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY STATE_PROVINCE ORDER BY obs DESC, SCIENTIFIC_NAME NULLS FIRST) AS rank FROM per
)
SELECT STATE_PROVINCE, CAST(rank AS INTEGER) AS rank, SCIENTIFIC_NAME, CAST(obs AS BIGINT) AS obs FROM ranked WHERE rank <= 3
