-- The streamed feed with re-deliveries dropped: one row per distinct feed row.
SELECT DISTINCT vanid, datemodified, datecreated, committee_id, change_source, modified_by, loaded_at, change_id FROM contact_feed
