WITH {ctes} SELECT _PostTag, CASE WHEN _UserReputation <= 1 THEN '1' WHEN _UserReputation < 100 THEN '2-99' WHEN _UserReputation < 1000 THEN '100-999' WHEN _UserReputation < 10000 THEN '1000-9999' WHEN _UserReputation >= 10000 THEN '10000+' END AS band, count(*) AS answers, avg(_Score) AS avg_score, count(*) FILTER (WHERE _Score <= 0) AS low_score FROM abt GROUP BY ALL
