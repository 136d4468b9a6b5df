SELECT _Id, _PostTypeId, _ParentId, _AcceptedAnswerId, _CreationDate, _Score, _ViewCount, _Body, _OwnerUserId, _LastActivityDate, _Title, _Tags, _AnswerCount, _CommentCount, _FavoriteCount, _ClosedDate FROM posts QUALIFY row_number() OVER (PARTITION BY _Id ORDER BY _LastActivityDate DESC) = 1
