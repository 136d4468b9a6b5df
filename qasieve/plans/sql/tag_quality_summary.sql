WITH {ctes}, q AS (SELECT _PostTag, _ParentId, answers, removed, CASE WHEN avg_after - avg_before > 0 THEN avg_after - avg_before END AS improvement FROM quality) SELECT _PostTag, count(*) AS questions, sum(answers)::BIGINT AS answers, sum(removed)::BIGINT AS removed, sum(removed) / sum(answers) AS removed_share, count(improvement) AS improved, avg(improvement) AS mean_improvement FROM q GROUP BY _PostTag
