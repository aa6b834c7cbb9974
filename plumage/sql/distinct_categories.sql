WITH {scoped_records}
SELECT DISTINCT CATEGORY FROM scoped
