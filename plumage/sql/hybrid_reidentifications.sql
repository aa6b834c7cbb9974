WITH versions AS (SELECT DISTINCT GLOBAL_UNIQUE_IDENTIFIER AS id, LAST_EDITED_DATE AS edited, TAXONOMIC_ORDER AS taxon FROM samples),
steps AS (
    SELECT id, taxon, lag(taxon) OVER w AS before, row_number() OVER w AS n
    FROM versions WINDOW w AS (PARTITION BY id ORDER BY edited)
)
SELECT a.SCIENTIFIC_NAME AS from_name, b.SCIENTIFIC_NAME AS to_name, count(*) AS changes, count(DISTINCT id) AS records
FROM steps LEFT JOIN species a ON a.TAXONOMIC_ORDER = before LEFT JOIN species b ON b.TAXONOMIC_ORDER = taxon
WHERE n > 1 AND before IS DISTINCT FROM taxon AND (a.CATEGORY = 'hybrid' OR b.CATEGORY = 'hybrid')
GROUP BY ALL
