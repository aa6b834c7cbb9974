WITH {scoped_records},
tx AS (SELECT DISTINCT nullif(regexp_replace(latin_name, '^\s+|\s+$', '', 'g'), '') AS SCIENTIFIC_NAME FROM taxonomy),
counts AS (SELECT COMMON_NAME, SCIENTIFIC_NAME, CAST(count(*) AS BIGINT) AS N FROM scoped GROUP BY ALL)
SELECT * FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM tx WHERE tx.SCIENTIFIC_NAME = c.SCIENTIFIC_NAME)
