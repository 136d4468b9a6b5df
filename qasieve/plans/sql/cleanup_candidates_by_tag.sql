WITH {ctes}, r AS (SELECT _PostTag, row_number() OVER (PARTITION BY _PostTag ORDER BY _improvement DESC, _ParentId) AS rank, _ParentId, _improvement FROM improv)
SELECT _PostTag, rank, _ParentId, _improvement, 'https://forum.example.net/questions/' || CAST(_ParentId AS VARCHAR) AS link FROM r WHERE rank <= 7
