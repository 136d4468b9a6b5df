WITH {ctes}
SELECT a._OwnerUserId, u._Reputation AS reputation, count(*) AS answers, count(*) FILTER (WHERE a._Score <= 0 AND u._Reputation < 100) AS removed, avg(a._Score) AS avg_score
FROM cur a JOIN cur_users u ON u._Id = a._OwnerUserId WHERE a._PostTypeId = 2 GROUP BY a._OwnerUserId, u._Reputation
