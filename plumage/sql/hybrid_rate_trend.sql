WITH {scoped_records},
yr AS (
    SELECT STATE_PROVINCE, year(OBSERVATION_DATE) AS year,
           count(*) FILTER (WHERE CATEGORY = 'hybrid') / count(*) AS rate
    FROM scoped WHERE CATEGORY IN ('species', 'issf', 'hybrid', 'intergrade', 'form', 'domestic') AND STATE_PROVINCE IS NOT NULL
    GROUP BY 1, 2
)
SELECT STATE_PROVINCE, CAST(count(*) AS BIGINT) AS years, regr_slope(rate, year) AS slope, regr_intercept(rate, year) AS intercept
FROM yr GROUP BY STATE_PROVINCE HAVING count(*) >= 3
