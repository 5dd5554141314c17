-- Race names outside the nine source categories: documents holding each and its label.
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
), names AS (
  SELECT DISTINCT path, unnest(json_extract_string(payload, '$.selfReportedRaces[*].reportedRaceName')) AS race_name
  FROM usable
)
SELECT race_name, count(*) AS documents,
       replace(replace(replace(replace(replace(race_name,
         'Asian', 'Asian/Asian American'),
         'Black or African American', 'Black/African American'),
         'Caucasian or White', 'Caucasian/White'),
         'Hispanic', 'Latino/Latina/Latinx'),
         'Native American', 'Native American/First Nations/Alaska Native') AS label
FROM names
WHERE race_name IS NOT NULL
  AND race_name NOT IN ('Asian', 'Black or African American', 'Caucasian or White', 'Hispanic',
                        'Middle Eastern', 'Native American', 'Native Hawaiian', 'Pacific Islander', 'Other')
GROUP BY race_name
