WITH g AS (SELECT DISTINCT grid_id, engine, extracted_at, received_at FROM table_grids)
SELECT engine, CAST(extracted_at AS DATE) AS day, count(*) AS n_grids,
       sum(CASE WHEN epoch_us(received_at) - epoch_us(extracted_at) > 86400000000 THEN 1 ELSE 0 END) AS n_late,
       max(CAST(floor((epoch_us(received_at) - epoch_us(extracted_at)) / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM g GROUP BY engine, day
