-- Per profile column: current profiles, filled ones (non-null, not ''), fill rate.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END AS last_sync FROM profile_history
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vanid ORDER BY last_sync DESC, dob DESC NULLS LAST, race DESC NULLS LAST, gender DESC NULLS LAST, class DESC NULLS LAST, hub DESC NULLS LAST, hub_role DESC NULLS LAST, secondary_hub_role DESC NULLS LAST, active DESC NULLS LAST, other_hub_role DESC NULLS LAST) AS rn
  FROM d WHERE last_sync IS NOT NULL
), lp AS (
  SELECT vanid, dob, race, gender, class, hub, hub_role, secondary_hub_role, active, date_updated, other_hub_role, last_sync FROM r WHERE rn = 1
), u AS (
  SELECT 'dob' AS column_name, dob AS v FROM lp UNION ALL SELECT 'race', race FROM lp
  UNION ALL SELECT 'gender', gender FROM lp UNION ALL SELECT 'class', class FROM lp
  UNION ALL SELECT 'hub', hub FROM lp UNION ALL SELECT 'hub_role', hub_role FROM lp
  UNION ALL SELECT 'secondary_hub_role', secondary_hub_role FROM lp
  UNION ALL SELECT 'active', active FROM lp UNION ALL SELECT 'other_hub_role', other_hub_role FROM lp
)
SELECT column_name, count(*) AS profiles, count(*) FILTER (WHERE v IS NOT NULL AND v <> '') AS filled,
       (count(*) FILTER (WHERE v IS NOT NULL AND v <> ''))::DOUBLE / count(*) AS fill_rate
FROM u GROUP BY column_name
