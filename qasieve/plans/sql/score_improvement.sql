WITH {ctes} SELECT * FROM improv
