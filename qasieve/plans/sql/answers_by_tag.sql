WITH {ctes} SELECT * FROM abt
