-- The ledger after appending every feed contact whose latest landed native
-- lookup has a status other than 200, with its error text cut to 999 characters.
WITH keys AS (
  SELECT DISTINCT vanid FROM contact_feed WHERE vanid IS NOT NULL
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path
                                 ORDER BY fetched_at DESC, status ASC NULLS LAST,
                                          payload ASC NULLS LAST, error ASC NULLS LAST) AS rn
    FROM api_responses) t
  WHERE rn = 1
)
SELECT vanid, error FROM sync_errors
UNION ALL
SELECT k.vanid, substr(l.error, 1, 999)
FROM keys k JOIN latest l ON l.path = 'people/' || CAST(k.vanid AS VARCHAR)
WHERE l.status <> 200
