WITH {scoped_records},
tx AS (
    SELECT nullif(regexp_replace(latin_name, '^\s+|\s+$', '', 'g'), '') AS SCIENTIFIC_NAME,
           nullif(regexp_replace(family, '^\s+|\s+$', '', 'g'), '') AS family
    FROM taxonomy
),
own AS (
    SELECT tx.family, count(*) AS family_records
    FROM scoped JOIN tx ON scoped.SCIENTIFIC_NAME = tx.SCIENTIFIC_NAME GROUP BY tx.family
),
h AS (SELECT SCIENTIFIC_NAME, count(*) AS obs, string_split(SCIENTIFIC_NAME, ' ') AS w FROM scoped WHERE CATEGORY = 'hybrid' GROUP BY SCIENTIFIC_NAME),
p AS (
    SELECT SCIENTIFIC_NAME, obs, CASE WHEN len(w) >= 2 THEN w[1] || ' ' || w[2] END AS parent FROM h
    UNION ALL
    SELECT SCIENTIFIC_NAME, obs, CASE WHEN len(w) >= 5 THEN w[4] || ' ' || w[5] WHEN len(w) = 4 THEN w[1] || ' ' || w[4] END FROM h
),
credited AS (
    SELECT DISTINCT p.SCIENTIFIC_NAME, p.obs, tx.family
    FROM p JOIN tx ON tx.SCIENTIFIC_NAME = p.parent
    WHERE p.parent NOT IN ('Anser sp.', 'cyanoptera (F1', 'cyanoptera (F2', 'type) x', 'cygnoides (Domestic', 'Selasphorus sp.')
),
per AS (SELECT family, sum(obs) AS hybrid_records FROM credited GROUP BY family)
SELECT own.family, CAST(coalesce(per.hybrid_records, 0) AS BIGINT) AS hybrid_records, CAST(own.family_records AS BIGINT) AS family_records,
       CASE WHEN own.family_records > 0 THEN coalesce(per.hybrid_records, 0) / own.family_records END AS rate
FROM own LEFT JOIN per ON per.family IS NOT DISTINCT FROM own.family
ORDER BY own.family NULLS FIRST
