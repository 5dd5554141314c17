-- One request per feed contact by its own id and one per stored external id.
SELECT DISTINCT vanid, id_type, path, 'reportedDemographics,customFields' AS expand
FROM (
  SELECT vanid, CAST(NULL AS VARCHAR) AS id_type, 'people/' || CAST(vanid AS VARCHAR) AS path
  FROM contact_feed WHERE vanid IS NOT NULL
  UNION ALL
  SELECT vanid,
         CASE WHEN lower(trim(id_type)) = 'vanid' THEN NULL ELSE lower(trim(id_type)) END,
         CASE WHEN lower(trim(id_type)) = 'vanid' THEN 'people/' || external_id
              ELSE 'people/' || lower(trim(id_type)) || ':' || external_id END
  FROM contact_external_ids
) r
