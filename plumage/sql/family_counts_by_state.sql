WITH {scoped_records},
tx AS (
    SELECT nullif(regexp_replace(latin_name, '^\s+|\s+$', '', 'g'), '') AS SCIENTIFIC_NAME,
           nullif(regexp_replace(family, '^\s+|\s+$', '', 'g'), '') AS family
    FROM taxonomy
)
SELECT scoped.STATE_PROVINCE, tx.family, CAST(count(*) AS BIGINT) AS total_obs
FROM scoped JOIN tx ON scoped.SCIENTIFIC_NAME = tx.SCIENTIFIC_NAME
GROUP BY 1, 2
