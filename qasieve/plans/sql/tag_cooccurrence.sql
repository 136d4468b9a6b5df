WITH {ctes}, pt AS (SELECT DISTINCT _Id, tag FROM (SELECT _Id, unnest(tags) AS tag FROM parsed) WHERE tag IN (SELECT _TagName FROM top))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts FROM pt a JOIN pt b ON a._Id = b._Id AND a.tag COLLATE C < b.tag COLLATE C GROUP BY ALL
