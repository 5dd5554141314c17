-- Per committee: contacts, synced, up to date, in the ledger, coverage.
WITH m AS (
  SELECT vanid, max(datemodified) AS mx FROM contact_feed WHERE vanid IS NOT NULL GROUP BY vanid
), s AS (
  SELECT vanid, max(CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END) AS last_sync FROM profile_history GROUP BY vanid
), st AS (
  SELECT m.vanid, s.last_sync IS NOT NULL AS synced,
         s.last_sync IS NOT NULL AND (m.mx IS NULL OR m.mx <= CAST(s.last_sync AS TIMESTAMP)) AS up_to_date,
         m.vanid IN (SELECT vanid FROM sync_errors WHERE vanid IS NOT NULL) AS failed
  FROM m LEFT JOIN s ON m.vanid = s.vanid
), pairs AS (
  SELECT DISTINCT committee_id, vanid FROM contact_feed WHERE vanid IS NOT NULL
)
SELECT committee_id, count(*) AS contacts, count(*) FILTER (WHERE synced) AS synced,
       count(*) FILTER (WHERE up_to_date) AS up_to_date, count(*) FILTER (WHERE failed) AS failed,
       (count(*) FILTER (WHERE synced))::DOUBLE / count(*) AS coverage
FROM pairs JOIN st USING (vanid) GROUP BY committee_id
