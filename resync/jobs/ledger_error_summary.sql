-- The ledger per status code: rows, distinct keys, NULL-key rows.
SELECT CASE WHEN regexp_full_match(substr(error, 1, 3), '[0-9]{3}') THEN substr(error, 1, 3) ELSE 'other' END AS status_code,
       count(*) AS entries, count(DISTINCT vanid) AS distinct_keys, count(*) FILTER (WHERE vanid IS NULL) AS null_keys
FROM sync_errors GROUP BY 1
