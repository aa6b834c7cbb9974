SELECT DISTINCT * FROM samples s
WHERE LAST_EDITED_DATE = (SELECT max(LAST_EDITED_DATE) FROM samples s2 WHERE s2.GLOBAL_UNIQUE_IDENTIFIER = s.GLOBAL_UNIQUE_IDENTIFIER)
