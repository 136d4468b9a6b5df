WITH {ctes} SELECT * FROM facts
