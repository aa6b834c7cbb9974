WITH {scoped_records},
found AS (SELECT DISTINCT SAMPLING_EVENT_IDENTIFIER AS visit, SCIENTIFIC_NAME AS name FROM scoped WHERE CATEGORY = 'species'),
pairs AS (
    SELECT a.name AS species_a, b.name AS species_b, count(*) AS shared_visits
    FROM found a JOIN found b ON a.visit = b.visit AND a.name < b.name AND split_part(a.name, ' ', 1) = split_part(b.name, ' ', 1)
    GROUP BY ALL
),
hybrids AS (
    SELECT *, CASE WHEN len(w) >= 2 THEN w[1] || ' ' || w[2] END AS parent_1,
           CASE WHEN len(w) >= 5 THEN w[4] || ' ' || w[5] WHEN len(w) = 4 THEN w[1] || ' ' || w[4] END AS parent_2
    FROM (SELECT SAMPLING_EVENT_IDENTIFIER AS visit, string_split(SCIENTIFIC_NAME, ' ') AS w FROM scoped WHERE CATEGORY = 'hybrid')
)
SELECT species_a, species_b, shared_visits, count(DISTINCT h.visit) AS hybrid_visits, count(DISTINCT h.visit) / shared_visits AS rate
FROM pairs LEFT JOIN hybrids h
  ON (parent_1 = species_a AND parent_2 = species_b) OR (parent_1 = species_b AND parent_2 = species_a)
GROUP BY species_a, species_b, shared_visits
