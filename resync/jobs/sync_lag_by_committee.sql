-- Per committee: synced contacts, those behind, and their lag in days (mean, nearest-rank median and 90th percentile, max).
WITH m AS (
  SELECT vanid, max(datemodified) AS mx FROM contact_feed WHERE vanid IS NOT NULL GROUP BY vanid
), s AS (
  SELECT vanid, max(CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END) AS last_sync FROM profile_history GROUP BY vanid
), lag AS (
  SELECT m.vanid, (CAST(m.mx AS DATE) - s.last_sync)::BIGINT AS lag_days
  FROM m JOIN s ON m.vanid = s.vanid WHERE m.mx IS NOT NULL AND s.last_sync IS NOT NULL
), pairs AS (
  SELECT DISTINCT committee_id, vanid FROM contact_feed WHERE vanid IS NOT NULL
), ranked AS (
  SELECT committee_id, lag_days,
         row_number() OVER (PARTITION BY committee_id ORDER BY lag_days) AS rn,
         count(*) OVER (PARTITION BY committee_id) AS n
  FROM pairs JOIN lag USING (vanid)
)
SELECT committee_id, count(*) AS synced_contacts, count(*) FILTER (WHERE lag_days > 0) AS behind,
       avg(lag_days) AS mean_lag_days,
       min(lag_days) FILTER (WHERE rn * 100 >= n * 50) AS p50_lag_days,
       min(lag_days) FILTER (WHERE rn * 100 >= n * 90) AS p90_lag_days,
       max(lag_days) AS max_lag_days
FROM ranked GROUP BY committee_id
