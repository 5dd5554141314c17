-- Each path's latest response: usable document (status 200, object payload with an
-- integer vanId) or an error row carrying the landed error text cut to 999
-- characters, or a short description when there is no error text.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path
                                 ORDER BY fetched_at DESC, status ASC NULLS LAST,
                                          payload ASC NULLS LAST, error ASC NULLS LAST) AS rn
    FROM api_responses) t
  WHERE rn = 1
), checked AS (
  SELECT *,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object,
         coalesce(CASE WHEN status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                       THEN json_type(json_extract(payload, '$.vanId')) IN ('BIGINT', 'UBIGINT') END, false) AS ok
  FROM latest
)
SELECT path,
       ok,
       CASE WHEN ok THEN CAST(CASE WHEN ok THEN json_extract(payload, '$.vanId') END AS BIGINT)
            WHEN starts_with(path, 'people/') AND regexp_full_match(substr(path, 8), '[0-9]+')
            THEN TRY_CAST(substr(path, 8) AS BIGINT) END AS vanid,
       CASE WHEN ok THEN NULL
            ELSE coalesce(substr(error, 1, 999),
                          CASE WHEN status IS NULL THEN 'no landed response'
                               WHEN status <> 200 THEN 'HTTP ' || CAST(status AS VARCHAR) || ' error without text'
                               WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty payload'
                               WHEN NOT is_object THEN 'payload is not a JSON object'
                               ELSE 'payload has no integer vanId' END) END AS error
FROM checked
