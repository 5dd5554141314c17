-- Members, active members and unknown activity per hub over current profiles.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END AS last_sync FROM profile_history
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vanid ORDER BY last_sync DESC, dob DESC NULLS LAST, race DESC NULLS LAST, gender DESC NULLS LAST, class DESC NULLS LAST, hub DESC NULLS LAST, hub_role DESC NULLS LAST, secondary_hub_role DESC NULLS LAST, active DESC NULLS LAST, other_hub_role DESC NULLS LAST) AS rn
  FROM d WHERE last_sync IS NOT NULL
), lp AS (
  SELECT vanid, dob, race, gender, class, hub, hub_role, secondary_hub_role, active, date_updated, other_hub_role, last_sync FROM r WHERE rn = 1
)
SELECT hub, count(*) AS members,
       count(*) FILTER (WHERE lower(trim(active)) = 'true') AS active_members,
       count(*) FILTER (WHERE active IS NULL) AS unknown
FROM lp GROUP BY hub
