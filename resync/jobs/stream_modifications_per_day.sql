-- Per day of modification: feed rows and distinct contacts, late rows included.
SELECT CAST(datemodified AS DATE) AS day, count(*) AS feed_rows, count(DISTINCT vanid) AS contacts
FROM contact_feed WHERE datemodified IS NOT NULL GROUP BY 1
