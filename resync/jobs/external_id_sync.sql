-- Stale contacts with external ids, each looked up at its smallest path that no other contact has.
WITH m AS (
  SELECT vanid, max(datemodified) AS mx
  FROM contact_feed WHERE vanid IS NOT NULL GROUP BY vanid
), s AS (
  SELECT vanid, max(CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                         THEN try_strptime(date_updated, '%m/%d/%Y')::DATE END) AS last_sync
  FROM profile_history GROUP BY vanid
), sel AS (
  SELECT m.vanid
  FROM m LEFT JOIN s ON m.vanid = s.vanid
  WHERE (s.last_sync IS NULL OR m.mx > CAST(s.last_sync AS TIMESTAMP))
    AND m.vanid NOT IN (SELECT vanid FROM sync_errors WHERE vanid IS NOT NULL)
), held AS (
  SELECT DISTINCT vanid,
         CASE WHEN lower(trim(id_type)) = 'vanid' THEN 'people/' || external_id
              ELSE 'people/' || lower(trim(id_type)) || ':' || external_id END AS path
  FROM contact_external_ids
), own AS (
  SELECT vanid, min(path) AS path
  FROM held WHERE path IN (SELECT path FROM held GROUP BY path HAVING count(*) = 1)
  GROUP BY vanid
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path
                                 ORDER BY fetched_at DESC, status ASC NULLS LAST,
                                          payload ASC NULLS LAST, error ASC NULLS LAST) AS rn
    FROM external_id_responses) t
  WHERE rn = 1
), checked AS (
  SELECT sel.vanid, own.path, l.status, l.payload, l.error,
         coalesce(CASE WHEN json_valid(l.payload) THEN json_type(l.payload) = 'OBJECT' END, false) AS is_object,
         coalesce(CASE WHEN l.status = 200 AND json_valid(l.payload) AND json_type(l.payload) = 'OBJECT'
                       THEN json_type(json_extract(l.payload, '$.vanId')) IN ('BIGINT', 'UBIGINT') END, false) AS ok
  FROM sel LEFT JOIN own ON own.vanid = sel.vanid LEFT JOIN latest l ON l.path = own.path
  WHERE sel.vanid IN (SELECT vanid FROM held)
)
SELECT vanid, path,
       CASE WHEN ok THEN 'enriched' ELSE 'error' END AS outcome,
       CASE WHEN ok THEN CAST(json_extract(payload, '$.vanId') AS BIGINT) END AS document_vanid,
       CASE WHEN ok THEN NULL
            WHEN path IS NULL THEN 'no lookup path that only this contact has'
            ELSE coalesce(substr(error, 1, 999),
                          CASE WHEN status IS NULL THEN 'no landed response'
                               WHEN status <> 200 THEN 'HTTP ' || CAST(status AS VARCHAR) || ' error without text'
                               WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty payload'
                               WHEN NOT is_object THEN 'payload is not a JSON object'
                               ELSE 'payload has no integer vanId' END) END AS error
FROM checked
