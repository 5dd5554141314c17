-- Uncapped backlog, distinct (contact, day) changes per day over the last 28 days, and daily 10,000-key runs needed.
WITH m AS (
  SELECT vanid, max(datemodified) AS mx FROM contact_feed WHERE vanid IS NOT NULL GROUP BY vanid
), s AS (
  SELECT vanid, max(CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END) AS last_sync FROM profile_history GROUP BY vanid
), stale AS (
  SELECT m.vanid FROM m LEFT JOIN s ON m.vanid = s.vanid
  WHERE (s.last_sync IS NULL OR m.mx > CAST(s.last_sync AS TIMESTAMP))
    AND m.vanid NOT IN (SELECT vanid FROM sync_errors WHERE vanid IS NOT NULL)
), days AS (
  SELECT DISTINCT vanid, CAST(datemodified AS DATE) AS d FROM contact_feed
  WHERE vanid IS NOT NULL AND datemodified IS NOT NULL
), f AS (
  SELECT (SELECT count(*) FROM stale) AS backlog,
         (SELECT count(*) FROM days WHERE d > (SELECT max(d) FROM days) - INTERVAL 28 DAY) / 28.0 AS daily_changes,
         10000::BIGINT AS cap
)
SELECT backlog, daily_changes, cap,
       CASE WHEN backlog = 0 THEN 0 WHEN daily_changes >= cap THEN NULL
            ELSE ceil(backlog / (cap - daily_changes))::BIGINT END AS runs_needed
FROM f
