-- Feed rows failing an ingest check, with the first reason that applies.
SELECT * FROM (
  SELECT vanid, datemodified, datecreated, committee_id, change_source, modified_by, loaded_at, change_id,
         CASE WHEN vanid IS NULL THEN 'null_vanid'
              WHEN datemodified IS NULL THEN 'null_datemodified'
              WHEN loaded_at < datemodified THEN 'loaded_before_modified'
              WHEN datemodified < datecreated THEN 'modified_before_created' END AS reason
  FROM contact_feed) t
WHERE reason IS NOT NULL
