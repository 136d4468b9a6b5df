WITH {ctes} SELECT * FROM facts WHERE _PostTag = 'java'
