WITH {ctes} SELECT _ParentId AS Posts, 'https://forum.example.net/questions/' || CAST(_ParentId AS VARCHAR) AS link FROM improv WHERE _PostTag = 'java' ORDER BY _improvement DESC, _ParentId LIMIT 7
