WITH tx AS (
    SELECT nullif(regexp_replace(latin_name, '^\s+|\s+$', '', 'g'), '') AS SCIENTIFIC_NAME,
           nullif(regexp_replace(family, '^\s+|\s+$', '', 'g'), '') AS family
    FROM taxonomy
)
SELECT tx.family, CAST(count(*) AS BIGINT) AS total_obs
FROM flat_records f JOIN tx ON f.SCIENTIFIC_NAME = tx.SCIENTIFIC_NAME
GROUP BY tx.family ORDER BY tx.family NULLS FIRST
