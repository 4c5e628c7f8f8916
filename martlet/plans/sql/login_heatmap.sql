SELECT CAST(isodow(login_ts) AS INTEGER) AS day_of_week, CAST(hour(login_ts) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS logins, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM fact_login GROUP BY 1, 2
