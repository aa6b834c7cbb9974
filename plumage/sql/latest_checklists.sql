SELECT DISTINCT * FROM checklists c
WHERE LAST_EDITED_DATE = (SELECT max(LAST_EDITED_DATE) FROM checklists c2 WHERE c2.SAMPLING_EVENT_IDENTIFIER = c.SAMPLING_EVENT_IDENTIFIER)
