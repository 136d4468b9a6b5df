-- Shared building blocks (DuckDB): current posts and users, parsed tags, top
-- tags, the facts table and answers with their question's tags.
cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY _Id ORDER BY _LastActivityDate DESC) = 1
),
cur_users AS (
  SELECT * FROM users
  QUALIFY row_number() OVER (PARTITION BY _Id ORDER BY _LastAccessDate DESC) = 1
),
parsed AS (
  SELECT *,
         CASE WHEN _Tags IS NULL OR _Tags = '' THEN NULL
              ELSE string_split(trim(trim(
                     replace(replace(replace(_Tags, '&lt;', '<'), '&gt;', '>'), '&amp;', '&'),
                     '>'), '<'), '><') END AS tags
  FROM cur
),
top AS (
  SELECT _Id, _TagName, _Count,
         row_number() OVER (ORDER BY _Count DESC NULLS LAST, _Id) AS rank
  FROM tags ORDER BY _Count DESC NULLS LAST, _Id LIMIT 100
),
ptags AS (
  SELECT _Id AS _PostId, unnest(tags) AS _PostTag, _Score FROM parsed
),
occ AS (
  SELECT _PostId, _PostTag, _Score FROM ptags WHERE _PostTag IN (SELECT _TagName FROM top)
),
tp AS (
  SELECT p._Id, p._ParentId, p._Score, p._PostTypeId, p._OwnerUserId, o._PostId, o._PostTag
  FROM parsed p LEFT JOIN occ o ON o._PostId = p._Id
),
facts AS (
  SELECT tp._Id, tp._ParentId, tp._Score, tp._PostTypeId, tp._PostTag, tp._OwnerUserId,
         u._Reputation AS _UserReputation
  FROM tp JOIN cur_users u ON tp._OwnerUserId = u._Id
),
abt AS (
  SELECT q._PostTag, a._ParentId, a._Id, a._Score, a._UserReputation
  FROM facts a
  JOIN (SELECT DISTINCT _Id, _PostTag FROM facts WHERE _PostTag IS NOT NULL) q ON q._Id = a._ParentId
  WHERE a._PostTypeId = 2 AND a._ParentId IS NOT NULL
),
quality AS (
  SELECT _PostTag, _ParentId, avg(_Score) AS avg_before,
         avg(_Score) FILTER (WHERE NOT coalesce(_Score <= 0 AND _UserReputation < 100, false)) AS avg_after,
         count(*) AS answers,
         count(*) FILTER (WHERE coalesce(_Score <= 0 AND _UserReputation < 100, false)) AS removed
  FROM abt GROUP BY _PostTag, _ParentId
),
before AS (SELECT _PostTag, _ParentId, avg_before AS _avgscore FROM quality),
after AS (SELECT _PostTag, _ParentId, avg_after AS _avgscore FROM quality WHERE avg_after IS NOT NULL),
improv AS (
  SELECT _PostTag, _ParentId, avg_after - avg_before AS _improvement FROM quality
  WHERE avg_after - avg_before > 0
)
