-- Lookups by external id: every holder of the id with the returned document's contact.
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
), paths AS (
  SELECT DISTINCT path,
         split_part(substr(path, 8), ':', 1) AS t,
         substr(substr(path, 8), strpos(substr(path, 8), ':') + 1) AS x
  FROM api_responses
  WHERE starts_with(path, 'people/') AND strpos(substr(path, 8), ':') > 0
), holders AS (
  SELECT DISTINCT lower(trim(id_type)) AS t, external_id AS x, vanid FROM contact_external_ids
), docs AS (
  SELECT path, CAST(json_extract(payload, '$.vanId') AS BIGINT) AS document_vanid FROM usable
)
SELECT p.path, h.vanid, d.document_vanid, d.document_vanid = h.vanid AS agrees
FROM paths p
LEFT JOIN holders h ON h.t = p.t AND h.x = p.x
LEFT JOIN docs d ON d.path = p.path
