WITH {ctes}, q AS (SELECT _Id, date_trunc('month', _CreationDate)::DATE AS month FROM cur WHERE _PostTypeId = 1),
t AS (SELECT x._PostTag, q.month, x.answers, x.removed, CASE WHEN x.avg_after - x.avg_before > 0 THEN x.avg_after - x.avg_before END AS improvement FROM quality x JOIN q ON q._Id = x._ParentId)
SELECT _PostTag, month, count(*) AS questions, sum(answers)::BIGINT AS answers, sum(removed)::BIGINT AS removed, sum(removed) / sum(answers) AS removed_share, count(improvement) AS improved, avg(improvement) AS mean_improvement FROM t GROUP BY ALL
