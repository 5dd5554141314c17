-- The change feed with exact re-deliveries removed.
SELECT DISTINCT vanid, datemodified, datecreated, committee_id, change_source, modified_by, loaded_at, change_id FROM contact_feed
