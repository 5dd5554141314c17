-- History contacts absent from the feed, with their row count and latest sync date.
SELECT vanid, count(*) AS history_rows, max(CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END) AS last_sync
FROM profile_history
WHERE vanid NOT IN (SELECT vanid FROM contact_feed WHERE vanid IS NOT NULL)
GROUP BY vanid
