-- Feed contacts without any readable sync, with first change, feed rows and ledger flag.
SELECT vanid, min(datemodified) AS first_modified, count(*) AS feed_rows,
       vanid IN (SELECT vanid FROM sync_errors WHERE vanid IS NOT NULL) AS in_ledger
FROM contact_feed
WHERE vanid IS NOT NULL
  AND vanid NOT IN (SELECT vanid FROM profile_history WHERE CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END IS NOT NULL)
GROUP BY vanid
