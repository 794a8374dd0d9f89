SELECT comm, list_filter([
    if(regexp_matches(comm, '^[A-Z,/]{3,}([[:space:]][A-Z]{2,})?([[:space:]][A-Z]{2,})?:'), 'N1', NULL),
    if(regexp_matches(comm, '[A-Z,^0-9]{3,}/'), 'N2', NULL),
    if(regexp_matches(comm, 'END OF (K)?DOR RESPONSE'), 'N3', NULL),
    if(regexp_matches(comm, '-{3,}'), 'N4', NULL),
    if(regexp_matches(comm, '10-[0-9]{2} \*{2,}'), 'N5', NULL),
    if(regexp_matches(comm, 'LICENSE:'), 'N6', NULL),
    if(regexp_matches(comm, '\*{3,}'), 'N7', NULL),
    if(regexp_matches(comm, 'Field Event'), 'N8', NULL),
    if(regexp_matches(comm, '\*{2} Event held for [0-9]{2} minutes'), 'N9', NULL)
], lambda rule_id: rule_id IS NOT NULL) AS hits
FROM (SELECT comm FROM evcom UNION SELECT comm FROM change_feed)
WHERE comm <> ''
