-- Every feed contact with the latest landed response at people/<vanid>, if any.
WITH req AS (
  SELECT DISTINCT vanid, 'people/' || CAST(vanid AS VARCHAR) AS path
  FROM contact_feed WHERE vanid IS NOT NULL
), latest AS (
  SELECT path, status, payload, error FROM (
    SELECT *, row_number() OVER (PARTITION BY path
                                 ORDER BY fetched_at DESC, status ASC NULLS LAST,
                                          payload ASC NULLS LAST, error ASC NULLS LAST) AS rn
    FROM api_responses) t
  WHERE rn = 1
)
SELECT req.vanid, req.path, latest.path IS NOT NULL AS found,
       latest.status, latest.payload, latest.error
FROM req LEFT JOIN latest ON req.path = latest.path
