WITH d AS (SELECT DISTINCT * FROM fact_login WHERE customer_id IS NOT NULL),
f AS (
    SELECT customer_id, login_ts,
           CASE WHEN lag(login_ts) OVER w IS NULL
                  OR login_ts - lag(login_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
    FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY login_ts)
),
g AS (
    SELECT customer_id, login_ts,
           sum(s) OVER (PARTITION BY customer_id ORDER BY login_ts, s DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM f
)
SELECT customer_id, min(login_ts) AS session_start, max(login_ts) AS session_end,
       CAST(count(*) AS BIGINT) AS logins
FROM g GROUP BY customer_id, sid
