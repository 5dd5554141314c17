-- Emails, phones and addresses of each contact, from the latest response that lists the section.
WITH docs AS MATERIALIZED (
  SELECT path, fetched_at, payload FROM api_responses
  WHERE coalesce(CASE WHEN status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                      THEN json_type(json_extract(payload, '$.vanId')) IN ('BIGINT', 'UBIGINT') END, false)),
lists AS (
  SELECT CAST(json_extract(payload, '$.vanId') AS BIGINT) AS vanid, section, path, fetched_at, payload,
         CASE section WHEN 'emails' THEN json_extract(payload, '$.emails')
                      WHEN 'phones' THEN json_extract(payload, '$.phones')
                      ELSE json_extract(payload, '$.addresses') END AS entries
  FROM docs, (VALUES ('emails'), ('phones'), ('addresses')) AS s(section)),
newest AS (
  SELECT vanid, section, fetched_at, CAST(entries AS JSON[]) AS entries FROM lists WHERE json_type(entries) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY vanid, section
                             ORDER BY fetched_at DESC, path DESC, payload DESC) = 1),
items AS (
  SELECT vanid, section, fetched_at, unnest(entries) AS e, generate_subscripts(entries, 1) AS position FROM newest)
SELECT vanid, section, position::INT AS position,
       CASE section
         WHEN 'emails' THEN e ->> '$.email'
         WHEN 'phones' THEN e ->> '$.phoneNumber'
         ELSE concat_ws(', ', nullif(e ->> '$.addressLine1', ''), nullif(e ->> '$.addressLine2', ''),
                        nullif(e ->> '$.city', ''), nullif(e ->> '$.stateOrProvince', ''),
                        nullif(e ->> '$.zipOrPostalCode', ''), nullif(e ->> '$.countryCode', '')) END AS value,
       CAST(e ->> '$.isPreferred' AS BOOLEAN) AS preferred,
       CASE section WHEN 'emails' THEN e ->> '$.subscriptionStatus'
                    WHEN 'phones' THEN e ->> '$.phoneOptInStatus' END AS consent,
       fetched_at
FROM items
