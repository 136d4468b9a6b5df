WITH {ctes}, qt AS (SELECT DISTINCT _Id, tag, _CreationDate FROM (SELECT _Id, _CreationDate, unnest(tags) AS tag FROM parsed WHERE _PostTypeId = 1) WHERE tag IN (SELECT _TagName FROM top)),
qm AS (SELECT tag, date_trunc('month', _CreationDate)::DATE AS month, count(*) AS questions FROM qt GROUP BY ALL),
am AS (SELECT qt.tag, date_trunc('month', a._CreationDate)::DATE AS month, count(*) AS answers, avg(a._Score) AS avg_answer_score FROM cur a JOIN qt ON qt._Id = a._ParentId WHERE a._PostTypeId = 2 GROUP BY ALL)
SELECT coalesce(qm.tag, am.tag) AS tag, coalesce(qm.month, am.month) AS month, coalesce(qm.questions, 0) AS questions, coalesce(am.answers, 0) AS answers, am.avg_answer_score
FROM qm FULL JOIN am ON qm.tag = am.tag AND qm.month = am.month
