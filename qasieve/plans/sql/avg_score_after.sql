WITH {ctes} SELECT _PostTag, _ParentId, avg(_Score) AS _avgscore FROM abt WHERE NOT coalesce(_Score <= 0 AND _UserReputation < 100, false) GROUP BY ALL
