WITH {ctes} SELECT _ParentId, _avgscore FROM after WHERE _PostTag = 'java' ORDER BY _ParentId NULLS LAST LIMIT 1000
