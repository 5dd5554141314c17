-- Per load day: rows, rows landing more than 7 days late, largest lag in whole seconds.
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS loaded_rows,
       count(*) FILTER (WHERE loaded_at > datemodified + INTERVAL 7 DAY) AS late_rows,
       max((epoch_us(loaded_at) - epoch_us(datemodified)) // 1000000) AS max_lag_seconds
FROM contact_feed GROUP BY 1
