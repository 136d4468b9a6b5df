WITH {ctes} SELECT _Id, _TagName, _Count, rank FROM top
