WITH v AS (SELECT _Id, _LastActivityDate, count(*) AS copies, any_value(_PostTypeId) AS t, any_value(_ParentId) AS parent, any_value(_OwnerUserId) AS owner, any_value(_CreationDate) AS created, any_value(_Tags IS NULL OR _Tags = '') AS untagged FROM posts GROUP BY _Id, _LastActivityDate),
r AS (
  SELECT _Id, _LastActivityDate, 'duplicate_copy' AS reason FROM v WHERE copies > 1
  UNION ALL SELECT _Id, _LastActivityDate, 'missing_owner' FROM v WHERE owner IS NULL
  UNION ALL SELECT _Id, _LastActivityDate, 'unknown_owner' FROM v WHERE owner IS NOT NULL AND owner NOT IN (SELECT _Id FROM users)
  UNION ALL SELECT _Id, _LastActivityDate, 'orphan_answer' FROM v WHERE t = 2 AND (parent IS NULL OR parent NOT IN (SELECT _Id FROM posts WHERE _PostTypeId = 1))
  UNION ALL SELECT _Id, _LastActivityDate, 'untagged_question' FROM v WHERE t = 1 AND untagged
  UNION ALL SELECT _Id, _LastActivityDate, 'time_order' FROM v WHERE _LastActivityDate < created)
SELECT * FROM r
