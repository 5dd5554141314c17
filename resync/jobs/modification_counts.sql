-- Per contact: feed rows, distinct change times, first and last change.
SELECT vanid, count(*) AS feed_rows, count(DISTINCT datemodified) AS changes,
       min(datemodified) AS first_modified, max(datemodified) AS last_modified
FROM contact_feed WHERE vanid IS NOT NULL GROUP BY vanid
