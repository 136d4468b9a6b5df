WITH {ctes}, r AS (SELECT * FROM (SELECT 'Before' AS series, _ParentId, avg_before AS value FROM quality WHERE _PostTag = 'java' ORDER BY _ParentId NULLS LAST LIMIT 1000) UNION ALL SELECT * FROM (SELECT 'After', _ParentId, avg_after FROM quality WHERE _PostTag = 'java' AND avg_after IS NOT NULL ORDER BY _ParentId NULLS LAST LIMIT 1000) UNION ALL SELECT * FROM (SELECT 'Posts', _ParentId, avg_after - avg_before FROM quality WHERE _PostTag = 'java' AND avg_after - avg_before > 0 ORDER BY avg_after - avg_before DESC, _ParentId LIMIT 7)) SELECT series, _ParentId, value, 'https://forum.example.net/questions/' || CAST(_ParentId AS VARCHAR) AS link FROM r
