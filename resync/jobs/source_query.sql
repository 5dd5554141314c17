-- The default statement: the stale-key selection written as SQL over the table views.
WITH m AS (
  SELECT vanid, max(datemodified) AS mx
  FROM contact_feed WHERE vanid IS NOT NULL GROUP BY vanid
), s AS (
  SELECT vanid, max(CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                         THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END) AS last_sync
  FROM profile_history GROUP BY vanid
)
SELECT m.vanid
FROM m LEFT JOIN s ON m.vanid = s.vanid
WHERE (s.last_sync IS NULL OR m.mx > CAST(s.last_sync AS TIMESTAMP))
  AND m.vanid NOT IN (SELECT vanid FROM sync_errors WHERE vanid IS NOT NULL)
ORDER BY m.vanid
LIMIT 10000
