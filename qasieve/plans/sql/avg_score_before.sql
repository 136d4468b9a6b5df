WITH {ctes} SELECT _PostTag, _ParentId, avg(_Score) AS _avgscore FROM abt GROUP BY ALL
