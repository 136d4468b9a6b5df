WITH {ctes}, qt AS (SELECT DISTINCT _Id, tag, _CreationDate FROM (SELECT _Id, _CreationDate, unnest(tags) AS tag FROM parsed WHERE _PostTypeId = 1) WHERE tag IN (SELECT _TagName FROM top)),
f AS (SELECT _ParentId, min(_CreationDate) AS first FROM cur WHERE _PostTypeId = 2 AND _ParentId IS NOT NULL GROUP BY _ParentId),
w AS (SELECT qt.tag, trunc((epoch_us(f.first) - epoch_us(qt._CreationDate)) / 1000000)::BIGINT AS wait FROM qt JOIN f ON f._ParentId = qt._Id)
SELECT tag, count(*) AS answered, quantile_disc(wait, 0.5) AS median_wait, avg(wait) AS mean_wait FROM w GROUP BY tag
