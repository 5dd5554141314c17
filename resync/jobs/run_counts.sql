-- Keys selected, enriched and sent to the ledger by one sync run.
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
  ORDER BY m.vanid
  LIMIT 10000
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path
                                 ORDER BY fetched_at DESC, status ASC NULLS LAST,
                                          payload ASC NULLS LAST, error ASC NULLS LAST) AS rn
    FROM api_responses) t
  WHERE rn = 1
), checked AS (
  SELECT sel.vanid,
         coalesce(CASE WHEN l.status = 200 AND json_valid(l.payload) AND json_type(l.payload) = 'OBJECT'
                       THEN json_type(json_extract(l.payload, '$.vanId')) IN ('BIGINT', 'UBIGINT') END, false) AS ok
  FROM sel LEFT JOIN latest l ON l.path = 'people/' || CAST(sel.vanid AS VARCHAR)
)
SELECT count(*) AS selected,
       count(*) FILTER (WHERE ok) AS enriched,
       count(*) FILTER (WHERE NOT ok) AS errors
FROM checked
