-- Native lookups (people/<digits>) whose usable latest document names another contact.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path
                                 ORDER BY fetched_at DESC, status ASC NULLS LAST,
                                          payload ASC NULLS LAST, error ASC NULLS LAST) AS rn
    FROM api_responses) t
  WHERE rn = 1
), usable AS (
  SELECT path, fetched_at, payload FROM latest
  WHERE coalesce(CASE WHEN status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                      THEN json_type(json_extract(payload, '$.vanId')) IN ('BIGINT', 'UBIGINT') END, false)
)
SELECT CAST(substr(path, 8) AS BIGINT) AS requested_vanid,
       CAST(json_extract(payload, '$.vanId') AS BIGINT) AS document_vanid, fetched_at
FROM usable
WHERE regexp_full_match(path, 'people/[0-9]+')
  AND CAST(json_extract(payload, '$.vanId') AS BIGINT) <> CAST(substr(path, 8) AS BIGINT)
