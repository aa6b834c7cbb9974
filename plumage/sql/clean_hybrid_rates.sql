WITH {scoped_records},
latest AS (SELECT GLOBAL_UNIQUE_IDENTIFIER, max(LAST_EDITED_DATE) AS edited FROM samples GROUP BY ALL),
clean AS (
    SELECT DISTINCT coalesce(GROUP_IDENTIFIER, SAMPLING_EVENT_IDENTIFIER) AS outing, SCIENTIFIC_NAME, CATEGORY
    FROM scoped JOIN latest ON latest.GLOBAL_UNIQUE_IDENTIFIER = scoped.GLOBAL_UNIQUE_IDENTIFIER AND edited = RECORD_EDITED
    WHERE APPROVED = 1
),
hybrids AS (
    SELECT *, CASE WHEN len(w) >= 2 THEN w[1] || ' ' || w[2] END AS parent_1,
           CASE WHEN len(w) >= 5 THEN w[4] || ' ' || w[5] WHEN len(w) = 4 THEN w[1] || ' ' || w[4] END AS parent_2
    FROM (SELECT SCIENTIFIC_NAME, string_split(SCIENTIFIC_NAME, ' ') AS w, count(DISTINCT outing) AS outings
          FROM clean WHERE CATEGORY = 'hybrid' GROUP BY ALL)
)
SELECT h.SCIENTIFIC_NAME, parent_1, parent_2, outings, count(DISTINCT p.outing) AS parent_outings,
       outings / nullif(count(DISTINCT p.outing), 0) AS rate
FROM hybrids h LEFT JOIN clean p ON p.SCIENTIFIC_NAME IN (parent_1, parent_2)
GROUP BY h.SCIENTIFIC_NAME, parent_1, parent_2, outings
