-- Changes per month, source and hub at the time; before its first sync a contact has its first hub.
WITH changes AS (
  SELECT vanid, datemodified::DATE AS day, trim(regexp_replace(lower(change_source), '\s+', ' ', 'g')) AS source
  FROM (SELECT DISTINCT * FROM contact_feed) WHERE vanid IS NOT NULL AND datemodified IS NOT NULL),
synced AS (
  SELECT *, CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN try_strptime(date_updated, '%m/%d/%Y') END::DATE AS last_sync
  FROM profile_history),
hubs AS (
  SELECT vanid, last_sync, hub FROM synced WHERE last_sync IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY vanid, last_sync
    ORDER BY dob DESC NULLS LAST, race DESC NULLS LAST, gender DESC NULLS LAST, class DESC NULLS LAST,
             hub DESC NULLS LAST, hub_role DESC NULLS LAST, secondary_hub_role DESC NULLS LAST,
             active DESC NULLS LAST, other_hub_role DESC NULLS LAST) = 1),
spans AS (
  SELECT vanid, hub,
         CASE WHEN last_sync = min(last_sync) OVER (PARTITION BY vanid) THEN DATE '0001-01-01' ELSE last_sync END AS since
  FROM hubs)
SELECT date_trunc('month', day)::DATE AS month, hub, source,
       count(*)::BIGINT AS changes, count(DISTINCT c.vanid)::BIGINT AS contacts
FROM changes c ASOF LEFT JOIN spans s ON c.vanid = s.vanid AND c.day >= s.since
GROUP BY ALL
