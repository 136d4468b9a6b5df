WITH {ctes} SELECT _PostId, _PostTag, _Score FROM ptags
