SELECT COMMON_NAME, CATEGORY, CAST(count(*) AS BIGINT) AS N FROM flat_records GROUP BY ALL
