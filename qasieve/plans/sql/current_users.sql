SELECT _Id, _Reputation, _CreationDate, _DisplayName, _LastAccessDate, _WebsiteUrl, _Location, _AboutMe, _Views, _UpVotes, _DownVotes, _AccountId FROM users QUALIFY row_number() OVER (PARTITION BY _Id ORDER BY _LastAccessDate DESC) = 1
