WITH {ctes}, a AS (SELECT * FROM cur WHERE _PostTypeId = 2 AND _ParentId IS NOT NULL),
s AS (SELECT _ParentId, count(*) AS n, avg(_Score) AS avg_score, max(_Score) AS max_score FROM a GROUP BY _ParentId)
SELECT q._Id, coalesce(s.n, 0) AS answers, s.avg_score, s.max_score, q._AnswerCount AS stored, q._AnswerCount <> coalesce(s.n, 0) AS count_mismatch,
  CASE WHEN q._AcceptedAnswerId IS NULL THEN 'none' WHEN EXISTS (SELECT 1 FROM a WHERE a._Id = q._AcceptedAnswerId AND a._ParentId = q._Id) THEN 'present' ELSE 'missing' END AS accepted
FROM cur q LEFT JOIN s ON s._ParentId = q._Id WHERE q._PostTypeId = 1
