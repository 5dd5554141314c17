-- Feed contacts that are not in the error ledger; NULL ledger keys are ignored.
SELECT DISTINCT vanid
FROM contact_feed
WHERE vanid IS NOT NULL
  AND vanid NOT IN (SELECT vanid FROM sync_errors WHERE vanid IS NOT NULL)
