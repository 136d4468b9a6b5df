WITH {ctes}, a AS (SELECT _PostTag, count(DISTINCT _PostId) AS n FROM ptags GROUP BY _PostTag)
SELECT t._Id, t._TagName, t._Count AS stored, coalesce(a.n, 0) AS actual, coalesce(a.n, 0) - t._Count AS drift FROM tags t LEFT JOIN a ON a._PostTag = t._TagName
