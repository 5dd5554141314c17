-- The 100 contacts with the most distinct change times, ties to the smaller id.
SELECT CAST(row_number() OVER (ORDER BY changes DESC, vanid) AS INTEGER) AS rank, vanid, changes
FROM (SELECT vanid, count(DISTINCT datemodified) AS changes
      FROM contact_feed WHERE vanid IS NOT NULL GROUP BY vanid) t
ORDER BY changes DESC, vanid LIMIT 100
