WITH {scoped_records}
SELECT DISTINCT SCIENTIFIC_NAME FROM scoped WHERE CATEGORY = 'hybrid'
