WITH {ctes}, a AS (SELECT _PostTag AS tag, count(DISTINCT _PostId) AS posts FROM ptags GROUP BY _PostTag)
SELECT tag, posts, row_number() OVER (ORDER BY posts DESC, tag COLLATE C) AS rank FROM a ORDER BY posts DESC, tag COLLATE C LIMIT 100
