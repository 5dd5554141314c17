-- Rows, distinct contacts and repeated rows per sync date (NULL for unreadable stamps).
WITH d AS (
  SELECT vanid, dob, race, gender, class, hub, hub_role, secondary_hub_role, active, date_updated, other_hub_role, count(*) AS n FROM profile_history GROUP BY ALL
)
SELECT CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END AS run_date, sum(n)::BIGINT AS history_rows, count(DISTINCT vanid) AS distinct_keys,
       (sum(n) - count(*))::BIGINT AS repeated_rows
FROM d GROUP BY 1
