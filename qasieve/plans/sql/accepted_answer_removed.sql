WITH {ctes}
SELECT q._Id, a._Id AS answer_id, a._Score AS answer_score, u._Reputation AS author_reputation
FROM cur q JOIN cur a ON a._Id = q._AcceptedAnswerId AND a._ParentId = q._Id AND a._PostTypeId = 2
JOIN cur_users u ON u._Id = a._OwnerUserId
WHERE q._PostTypeId = 1 AND a._Score <= 0 AND u._Reputation < 100
