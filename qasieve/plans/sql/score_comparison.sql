WITH {ctes} SELECT * FROM (SELECT 'Before' AS series, _ParentId, _avgscore FROM before WHERE _PostTag = 'java' ORDER BY _ParentId NULLS LAST LIMIT 1000) UNION ALL SELECT * FROM (SELECT 'After', _ParentId, _avgscore FROM after WHERE _PostTag = 'java' ORDER BY _ParentId NULLS LAST LIMIT 1000)
