-- Keys whose every ledger row is a temporary failure (429, 500, 502, 503, 504).
SELECT vanid, count(*) AS entries
FROM sync_errors WHERE vanid IS NOT NULL
GROUP BY vanid
HAVING bool_and(coalesce(starts_with(error, '429') OR starts_with(error, '500') OR starts_with(error, '502')
                         OR starts_with(error, '503') OR starts_with(error, '504'), false))
