-- Per (from hub, to hub): moves between consecutive kept syncs of a contact, distinct contacts, first and last move date.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END AS last_sync FROM profile_history
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vanid, last_sync ORDER BY dob DESC NULLS LAST, race DESC NULLS LAST, gender DESC NULLS LAST, class DESC NULLS LAST, hub DESC NULLS LAST, hub_role DESC NULLS LAST, secondary_hub_role DESC NULLS LAST, active DESC NULLS LAST, other_hub_role DESC NULLS LAST) AS rn
  FROM d WHERE last_sync IS NOT NULL
), k AS (
  SELECT vanid, last_sync, hub, lag(last_sync) OVER w AS p_sync, lag(hub) OVER w AS p_hub
  FROM r WHERE rn = 1
  WINDOW w AS (PARTITION BY vanid ORDER BY last_sync)
)
SELECT p_hub AS from_hub, hub AS to_hub, count(*) AS moves, count(DISTINCT vanid) AS contacts,
       min(last_sync) AS first_move, max(last_sync) AS last_move
FROM k WHERE p_sync IS NOT NULL AND hub IS DISTINCT FROM p_hub
GROUP BY 1, 2
