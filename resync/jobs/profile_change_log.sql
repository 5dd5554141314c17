-- Fields that changed between consecutive kept syncs of each contact.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END AS last_sync FROM profile_history
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vanid, last_sync ORDER BY dob DESC NULLS LAST, race DESC NULLS LAST, gender DESC NULLS LAST, class DESC NULLS LAST, hub DESC NULLS LAST, hub_role DESC NULLS LAST, secondary_hub_role DESC NULLS LAST, active DESC NULLS LAST, other_hub_role DESC NULLS LAST) AS rn
  FROM d WHERE last_sync IS NOT NULL
), k AS (
  SELECT *,
         lag(last_sync) OVER w AS p_sync,
         lag(dob) OVER w AS p_dob, lag(race) OVER w AS p_race, lag(gender) OVER w AS p_gender,
         lag(class) OVER w AS p_class, lag(hub) OVER w AS p_hub, lag(hub_role) OVER w AS p_hub_role,
         lag(secondary_hub_role) OVER w AS p_secondary_hub_role, lag(active) OVER w AS p_active,
         lag(other_hub_role) OVER w AS p_other_hub_role
  FROM r WHERE rn = 1
  WINDOW w AS (PARTITION BY vanid ORDER BY last_sync)
), c AS (
  SELECT vanid, last_sync, 'dob' AS column_name, p_dob AS old_value, dob AS new_value FROM k WHERE p_sync IS NOT NULL AND dob IS DISTINCT FROM p_dob
  UNION ALL SELECT vanid, last_sync, 'race', p_race, race FROM k WHERE p_sync IS NOT NULL AND race IS DISTINCT FROM p_race
  UNION ALL SELECT vanid, last_sync, 'gender', p_gender, gender FROM k WHERE p_sync IS NOT NULL AND gender IS DISTINCT FROM p_gender
  UNION ALL SELECT vanid, last_sync, 'class', p_class, class FROM k WHERE p_sync IS NOT NULL AND class IS DISTINCT FROM p_class
  UNION ALL SELECT vanid, last_sync, 'hub', p_hub, hub FROM k WHERE p_sync IS NOT NULL AND hub IS DISTINCT FROM p_hub
  UNION ALL SELECT vanid, last_sync, 'hub_role', p_hub_role, hub_role FROM k WHERE p_sync IS NOT NULL AND hub_role IS DISTINCT FROM p_hub_role
  UNION ALL SELECT vanid, last_sync, 'secondary_hub_role', p_secondary_hub_role, secondary_hub_role FROM k WHERE p_sync IS NOT NULL AND secondary_hub_role IS DISTINCT FROM p_secondary_hub_role
  UNION ALL SELECT vanid, last_sync, 'active', p_active, active FROM k WHERE p_sync IS NOT NULL AND active IS DISTINCT FROM p_active
  UNION ALL SELECT vanid, last_sync, 'other_hub_role', p_other_hub_role, other_hub_role FROM k WHERE p_sync IS NOT NULL AND other_hub_role IS DISTINCT FROM p_other_hub_role
)
SELECT vanid, last_sync AS changed_on, column_name, old_value, new_value FROM c
