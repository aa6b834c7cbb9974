WITH tx AS (SELECT DISTINCT regexp_replace(latin_name, '^\s+|\s+$', '', 'g') AS n FROM taxonomy WHERE latin_name IS NOT NULL)
SELECT CATEGORY, CAST(count(*) AS BIGINT) AS taxa,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tx WHERE tx.n = sp.SCIENTIFIC_NAME)) AS BIGINT) AS matched
FROM species sp GROUP BY CATEGORY
