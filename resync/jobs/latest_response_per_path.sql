-- Per path, the latest landed response and the number of fetches of the path.
SELECT path, status, payload, error, fetched_at, fetch_count
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY path
                            ORDER BY fetched_at DESC, status ASC NULLS LAST,
                                     payload ASC NULLS LAST, error ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY path) AS fetch_count
  FROM api_responses
) t
WHERE rn = 1
