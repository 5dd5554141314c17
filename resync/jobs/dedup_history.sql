-- The history with exact repeats removed.
SELECT DISTINCT vanid, dob, race, gender, class, hub, hub_role, secondary_hub_role, active, date_updated, other_hub_role FROM profile_history
