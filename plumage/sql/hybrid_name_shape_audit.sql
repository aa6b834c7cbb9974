WITH h AS (SELECT TAXONOMIC_ORDER, SCIENTIFIC_NAME, string_split(SCIENTIFIC_NAME, ' ') AS w FROM species WHERE CATEGORY = 'hybrid')
SELECT TAXONOMIC_ORDER, SCIENTIFIC_NAME, CAST(len(w) AS INTEGER) AS words,
       CAST(nullif(list_position(w, 'x'), 0) AS INTEGER) AS x_position,
       coalesce(len(w) IN (4, 5) AND list_position(w, 'x') = 3, false) AS regular
FROM h
