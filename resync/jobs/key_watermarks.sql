-- Per feed contact: latest modification and latest strict MM/dd/yyyy sync date.
WITH m AS (
  SELECT vanid, max(datemodified) AS max_datemodified
  FROM contact_feed WHERE vanid IS NOT NULL GROUP BY vanid
), s AS (
  SELECT vanid, max(CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                         THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END) AS last_sync
  FROM profile_history GROUP BY vanid
)
SELECT m.vanid, m.max_datemodified, s.last_sync
FROM m LEFT JOIN s ON m.vanid = s.vanid
