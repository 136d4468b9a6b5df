WITH {ctes},
owned AS (
  SELECT q._PostTag, a._OwnerUserId
  FROM facts a
  JOIN (SELECT DISTINCT _Id, _PostTag FROM facts WHERE _PostTag IS NOT NULL) q ON q._Id = a._ParentId
  WHERE a._PostTypeId = 2 AND a._ParentId IS NOT NULL
),
per AS (SELECT _PostTag, _OwnerUserId, count(*) AS n FROM owned GROUP BY _PostTag, _OwnerUserId),
ranked AS (
  SELECT _PostTag, n,
         row_number() OVER (PARTITION BY _PostTag ORDER BY n DESC, _OwnerUserId) AS r,
         count(*) OVER (PARTITION BY _PostTag) AS authors,
         sum(n) OVER (PARTITION BY _PostTag) AS answers
  FROM per
),
g AS (
  SELECT _PostTag, CAST(any_value(authors) AS BIGINT) AS authors, CAST(any_value(answers) AS BIGINT) AS answers,
         CAST((any_value(authors) + 99) // 100 AS BIGINT) AS top_authors,
         CAST(sum(n) FILTER (WHERE r <= (authors + 99) // 100) AS BIGINT) AS top_answers
  FROM ranked GROUP BY _PostTag
)
SELECT _PostTag, authors, answers, top_authors, top_answers, top_answers / answers AS top_share FROM g
