-- Per hub and role: members holding it as primary role and in any role slot.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END AS last_sync FROM profile_history
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vanid ORDER BY last_sync DESC, dob DESC NULLS LAST, race DESC NULLS LAST, gender DESC NULLS LAST, class DESC NULLS LAST, hub DESC NULLS LAST, hub_role DESC NULLS LAST, secondary_hub_role DESC NULLS LAST, active DESC NULLS LAST, other_hub_role DESC NULLS LAST) AS rn
  FROM d WHERE last_sync IS NOT NULL
), lp AS (
  SELECT vanid, dob, race, gender, class, hub, hub_role, secondary_hub_role, active, date_updated, other_hub_role, last_sync FROM r WHERE rn = 1
), roles AS (
  SELECT DISTINCT vanid, hub, hub_role, role FROM (
    SELECT vanid, hub, hub_role, hub_role AS role FROM lp
    UNION ALL SELECT vanid, hub, hub_role, secondary_hub_role FROM lp
    UNION ALL SELECT vanid, hub, hub_role, other_hub_role FROM lp) t
  WHERE role IS NOT NULL
)
SELECT hub, role, count(*) FILTER (WHERE hub_role = role) AS as_primary, count(*) AS any_slot
FROM roles GROUP BY hub, role
