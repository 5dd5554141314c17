-- Every fetch that is not a usable document, as a ledger row with its path.
WITH checked AS (
  SELECT *,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object,
         coalesce(CASE WHEN status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                       THEN json_type(json_extract(payload, '$.vanId')) IN ('BIGINT', 'UBIGINT') END, false) AS ok
  FROM api_responses
)
SELECT CASE WHEN starts_with(path, 'people/') AND regexp_full_match(substr(path, 8), '[0-9]+')
            THEN TRY_CAST(substr(path, 8) AS BIGINT) END AS vanid,
       path,
       coalesce(substr(error, 1, 999),
                CASE WHEN status IS NULL THEN 'no landed response'
                     WHEN status <> 200 THEN 'HTTP ' || CAST(status AS VARCHAR) || ' error without text'
                     WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty payload'
                     WHEN NOT is_object THEN 'payload is not a JSON object'
                     ELSE 'payload has no integer vanId' END) AS error
FROM checked WHERE NOT ok
