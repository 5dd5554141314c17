-- Contacts that stored rows belong to but the feed no longer has, with the rows erased for each.
WITH holders AS (
  SELECT DISTINCT vanid,
         CASE WHEN lower(trim(id_type)) = 'vanid' THEN 'people/' || external_id
              ELSE 'people/' || lower(trim(id_type)) || ':' || external_id END AS path
  FROM contact_external_ids
), responses AS (
  SELECT row_number() OVER () AS id, path,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
               AND json_type(json_extract(payload, '$.vanId')) IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(payload, '$.vanId') AS BIGINT) END AS document
  FROM (SELECT path, payload FROM api_responses UNION ALL SELECT path, payload FROM external_id_responses) r
), owned AS (
  SELECT id, document AS vanid FROM responses
  UNION
  SELECT id, TRY_CAST(substr(path, 8) AS BIGINT) FROM responses
  WHERE path = 'people/' || CAST(TRY_CAST(substr(path, 8) AS BIGINT) AS VARCHAR)
  UNION
  SELECT id, vanid FROM responses JOIN holders USING (path)
), found AS (
  SELECT vanid, 1 AS h, 0 AS l, 0 AS x, 0 AS r FROM profile_history
  UNION ALL SELECT vanid, 0, 1, 0, 0 FROM sync_errors
  UNION ALL SELECT vanid, 0, 0, 1, 0 FROM contact_external_ids
  UNION ALL SELECT vanid, 0, 0, 0, 1 FROM owned
)
SELECT vanid, CAST(sum(h) AS BIGINT) AS history_rows, CAST(sum(l) AS BIGINT) AS ledger_rows,
       CAST(sum(x) AS BIGINT) AS external_id_rows, CAST(sum(r) AS BIGINT) AS response_rows
FROM found
WHERE vanid IS NOT NULL AND vanid NOT IN (SELECT vanid FROM contact_feed WHERE vanid IS NOT NULL)
GROUP BY vanid
