WITH {ctes} SELECT _Id, tags FROM parsed
