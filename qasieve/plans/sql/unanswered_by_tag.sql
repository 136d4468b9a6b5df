WITH {ctes}, qt AS (SELECT DISTINCT _Id, tag FROM (SELECT _Id, unnest(tags) AS tag FROM parsed WHERE _PostTypeId = 1) WHERE tag IN (SELECT _TagName FROM top)),
ans AS (SELECT DISTINCT _ParentId FROM cur WHERE _PostTypeId = 2)
SELECT tag, count(*) AS questions, count(*) FILTER (WHERE _Id NOT IN (SELECT _ParentId FROM ans WHERE _ParentId IS NOT NULL)) AS unanswered,
  count(*) FILTER (WHERE _Id NOT IN (SELECT _ParentId FROM ans WHERE _ParentId IS NOT NULL)) / count(*) AS share
FROM qt GROUP BY tag
