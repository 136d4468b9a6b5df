WITH {ctes} SELECT _Id, _ParentId, _Score, _PostTypeId, _OwnerUserId, _PostId, _PostTag FROM tp
