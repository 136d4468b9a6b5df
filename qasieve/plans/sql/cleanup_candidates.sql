WITH {ctes} SELECT _ParentId AS Posts FROM improv WHERE _PostTag = 'java' ORDER BY _improvement DESC, _ParentId LIMIT 7
