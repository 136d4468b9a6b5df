WITH {ctes} SELECT _PostTag AS tag, count(DISTINCT _PostId) AS posts, count(*) AS uses FROM ptags WHERE _PostTag NOT IN (SELECT _TagName FROM tags) GROUP BY _PostTag
