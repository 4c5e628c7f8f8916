-- Shared prefix: the reporting calendar 2024-01-01..2025-12-31 (731 days).
cal AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
           CAST(d AS DATE) AS date_value,
           CAST(year(d) AS INTEGER) AS year,
           CAST(month(d) AS INTEGER) AS month,
           strftime(d, '%B') AS month_name,
           CAST(isodow(d) AS INTEGER) AS day_of_week
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(d)
)
