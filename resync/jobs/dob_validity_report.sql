-- Usable latest documents per birth-date format class.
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
), c AS (
  SELECT CASE
           WHEN NOT list_contains(json_keys(payload), 'dateOfBirth') THEN 'absent'
           WHEN json_type(json_extract(payload, '$.dateOfBirth')) = 'NULL' THEN 'null'
           WHEN json_extract_string(payload, '$.dateOfBirth') = '' THEN 'empty'
           WHEN regexp_full_match(json_extract_string(payload, '$.dateOfBirth'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                AND try_strptime(substr(json_extract_string(payload, '$.dateOfBirth'), 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'iso_timestamp'
           WHEN regexp_full_match(json_extract_string(payload, '$.dateOfBirth'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND try_strptime(json_extract_string(payload, '$.dateOfBirth'), '%Y-%m-%d') IS NOT NULL THEN 'iso_date'
           WHEN regexp_full_match(json_extract_string(payload, '$.dateOfBirth'), '[0-9]{4}') THEN 'year_only'
           ELSE 'other' END AS dob_class
  FROM usable
)
SELECT dob_class, count(*) AS documents FROM c GROUP BY dob_class
