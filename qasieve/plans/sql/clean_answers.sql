WITH {ctes} SELECT * FROM abt WHERE NOT coalesce(_Score <= 0 AND _UserReputation < 100, false)
