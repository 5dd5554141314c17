-- One row per feed contact: latest change, current profile, ledger flag and refresh need.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END AS last_sync FROM profile_history
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vanid ORDER BY last_sync DESC, dob DESC NULLS LAST, race DESC NULLS LAST, gender DESC NULLS LAST, class DESC NULLS LAST, hub DESC NULLS LAST, hub_role DESC NULLS LAST, secondary_hub_role DESC NULLS LAST, active DESC NULLS LAST, other_hub_role DESC NULLS LAST) AS rn
  FROM d WHERE last_sync IS NOT NULL
), lp AS (
  SELECT vanid, dob, race, gender, class, hub, hub_role, secondary_hub_role, active, date_updated, other_hub_role, last_sync FROM r WHERE rn = 1
), m AS (
  SELECT vanid, max(datemodified) AS max_datemodified FROM contact_feed WHERE vanid IS NOT NULL GROUP BY vanid
)
SELECT m.vanid, m.max_datemodified, lp.last_sync, lp.dob, lp.race, lp.gender, lp.class, lp.hub, lp.hub_role,
       lp.secondary_hub_role, lp.active, lp.other_hub_role,
       m.vanid IN (SELECT vanid FROM sync_errors WHERE vanid IS NOT NULL) AS in_ledger,
       lp.last_sync IS NULL OR coalesce(m.max_datemodified > CAST(lp.last_sync AS TIMESTAMP), false) AS needs_refresh
FROM m LEFT JOIN lp ON m.vanid = lp.vanid
