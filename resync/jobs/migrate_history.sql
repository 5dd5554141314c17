-- Distinct history rows with a readable sync date, with dates, lists and flags instead of text.
WITH distinct_rows AS (SELECT DISTINCT * FROM profile_history),
dated AS (
  SELECT *,
         CASE WHEN regexp_full_match(dob, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(dob, '%m/%d/%Y')
              WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dob, '%Y-%m-%d')
         END::DATE AS birth_date,
         CASE WHEN regexp_full_match(date_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(date_updated, '%m/%d/%Y')
              WHEN regexp_full_match(date_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(date_updated, '%Y-%m-%d')
         END::DATE AS synced_on
  FROM distinct_rows)
SELECT vanid, birth_date,
       CASE WHEN birth_date IS NOT NULL THEN year(birth_date)
            WHEN regexp_full_match(dob, '[0-9]{4}') THEN dob::INT END AS birth_year,
       CASE WHEN race = '' THEN [] ELSE string_split(race, ',') END AS races,
       CASE WHEN gender = '' THEN [] ELSE string_split(gender, ',') END AS genders,
       class, hub, hub_role, secondary_hub_role, other_hub_role,
       CASE lower(trim(active)) WHEN 'true' THEN true WHEN 'false' THEN false END AS active,
       synced_on
FROM dated WHERE synced_on IS NOT NULL
