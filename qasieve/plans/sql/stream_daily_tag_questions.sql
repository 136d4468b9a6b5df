WITH p AS (SELECT _Id, _CreationDate, CASE WHEN _Tags IS NULL OR _Tags = '' THEN NULL ELSE string_split(trim(trim(replace(replace(replace(_Tags, '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '>'), '<'), '><') END AS tags FROM posts WHERE _PostTypeId = 1),
q AS (SELECT DISTINCT _Id, tag, CAST(_CreationDate AS DATE) AS day FROM (SELECT _Id, _CreationDate, unnest(tags) AS tag FROM p))
SELECT tag, day, count(*) AS questions FROM q GROUP BY tag, day
