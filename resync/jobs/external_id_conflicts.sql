-- Identifiers (normalised type, id) held by two or more distinct contacts.
SELECT lower(trim(id_type)) AS id_type, external_id, count(DISTINCT vanid) AS holders,
       list_sort(list_distinct(list(vanid))) AS vanids
FROM contact_external_ids GROUP BY 1, 2 HAVING count(DISTINCT vanid) >= 2
