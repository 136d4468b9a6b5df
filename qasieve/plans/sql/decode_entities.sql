WITH {ctes}
SELECT _Id,
  replace(replace(replace(replace(replace(replace(replace(replace(_Title, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x41;', 'A'), '&#xa;', chr(10)), '&copy;', chr(169)), '&amp;', '&') AS _Title,
  replace(replace(replace(replace(replace(replace(replace(replace(_Body, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x41;', 'A'), '&#xa;', chr(10)), '&copy;', chr(169)), '&amp;', '&') AS _Body
FROM cur
