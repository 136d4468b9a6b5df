WITH {ctes} SELECT _PostTag, _ParentId, avg_before, avg_after, CASE WHEN avg_after - avg_before > 0 THEN avg_after - avg_before END AS improvement, answers, removed FROM quality
