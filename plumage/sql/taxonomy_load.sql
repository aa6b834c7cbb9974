WITH cleaned AS (
    SELECT sort_order,
           nullif(regexp_replace(latin_name, '^\s+|\s+$', '', 'g'), '') AS n,
           nullif(regexp_replace(family, '^\s+|\s+$', '', 'g'), '') AS f
    FROM taxonomy
)
SELECT CAST(sort_order AS BIGINT) AS sort_order,
       CASE WHEN n <> 'NA' THEN n END AS SCIENTIFIC_NAME,
       CASE WHEN f <> 'NA' THEN f END AS family
FROM cleaned
