WITH {scoped_records},
tx AS (
    SELECT nullif(nullif(regexp_replace(latin_name, '^\s+|\s+$', '', 'g'), ''), 'NA') AS SCIENTIFIC_NAME,
           nullif(nullif(regexp_replace(family, '^\s+|\s+$', '', 'g'), ''), 'NA') AS family
    FROM taxonomy
)
SELECT tx.family, CAST(count(*) AS BIGINT) AS total_obs
FROM scoped JOIN tx ON scoped.SCIENTIFIC_NAME = tx.SCIENTIFIC_NAME
GROUP BY tx.family ORDER BY tx.family NULLS FIRST
