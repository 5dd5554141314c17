-- Every request with the full default section list (database code 1: nothing removed).
SELECT DISTINCT vanid, path,
       'contributionHistory,addresses,phones,emails,codes,customFields,externalIds,preferences,recordedAddresses,reportedDemographics,suppressions,cases,customProperties,districts,electionRecords,membershipStatuses,notes,organizationRoles,disclosureFieldValues' AS expand
FROM (
  SELECT vanid, 'people/' || CAST(vanid AS VARCHAR) AS path
  FROM contact_feed WHERE vanid IS NOT NULL
  UNION ALL
  SELECT vanid,
         CASE WHEN lower(trim(id_type)) = 'vanid' THEN 'people/' || external_id
              ELSE 'people/' || lower(trim(id_type)) || ':' || external_id END
  FROM contact_external_ids
) r
