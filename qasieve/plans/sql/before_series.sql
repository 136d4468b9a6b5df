WITH {ctes} SELECT _ParentId, _avgscore FROM before WHERE _PostTag = 'java' ORDER BY _ParentId NULLS LAST LIMIT 1000
