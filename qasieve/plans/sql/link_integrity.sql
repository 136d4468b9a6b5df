WITH l AS (SELECT _Id, count(*) AS copies, any_value(_PostId) AS p, any_value(_RelatedPostId) AS rp, any_value(_LinkTypeId) AS lt FROM post_links GROUP BY _Id)
SELECT _Id, 'duplicate_copy' AS reason FROM l WHERE copies > 1
UNION ALL SELECT _Id, 'missing_post' FROM l WHERE p NOT IN (SELECT _Id FROM posts)
UNION ALL SELECT _Id, 'missing_related' FROM l WHERE rp NOT IN (SELECT _Id FROM posts)
UNION ALL SELECT _Id, 'self_link' FROM l WHERE p = rp
UNION ALL SELECT _Id, 'unknown_type' FROM l WHERE lt NOT IN (1, 3)
