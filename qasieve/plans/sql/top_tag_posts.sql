WITH {ctes} SELECT _PostId, _PostTag, _Score AS _PostScore FROM occ
