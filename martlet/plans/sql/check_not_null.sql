WITH {calendar},
cal2 AS (
    SELECT *, CAST(weekofyear(date_value) AS INTEGER) AS week_of_year, strftime(date_value, '%A') AS day_name FROM cal
)
SELECT * FROM (
    SELECT 'raw_tickets' AS table_name, 'not_null(' || c || ')' AS constraint_name, CAST(v AS BIGINT) AS violations
    FROM (SELECT count(*) - count(date_key) AS date_key, count(*) - count(service_id) AS service_id,
                 count(*) - count(team_id) AS team_id, count(*) - count(agent_id) AS agent_id,
                 count(*) - count(priority) AS priority, count(*) - count(status) AS status,
                 count(*) - count(created_ts) AS created_ts, count(*) - count(reopened_flag) AS reopened_flag
          FROM raw_tickets) UNPIVOT (v FOR c IN (date_key, service_id, team_id, agent_id, priority, status,
                                                 created_ts, reopened_flag))
    UNION ALL
    SELECT 'raw_incidents', 'not_null(' || c || ')', CAST(v AS BIGINT)
    FROM (SELECT count(*) - count(date_key) AS date_key, count(*) - count(service_id) AS service_id,
                 count(*) - count(team_id) AS team_id, count(*) - count(severity) AS severity,
                 count(*) - count(duration_minutes) AS duration_minutes,
                 count(*) - count(customers_affected) AS customers_affected, count(*) - count(sla_met) AS sla_met
          FROM raw_incidents) UNPIVOT (v FOR c IN (date_key, service_id, team_id, severity, duration_minutes,
                                                   customers_affected, sla_met))
    UNION ALL
    SELECT 'service_catalog', 'not_null(' || c || ')', CAST(v AS BIGINT)
    FROM (SELECT count(*) - count(service_name) AS service_name, count(*) - count(service_category) AS service_category
          FROM service_catalog) UNPIVOT (v FOR c IN (service_name, service_category))
    UNION ALL
    SELECT 'team_roster', 'not_null(' || c || ')', CAST(v AS BIGINT)
    FROM (SELECT count(*) - count(team_name) AS team_name, count(*) - count(region) AS region FROM team_roster)
         UNPIVOT (v FOR c IN (team_name, region))
    UNION ALL
    SELECT 'agent_roster', 'not_null(' || c || ')', CAST(v AS BIGINT)
    FROM (SELECT count(*) - count(agent_name) AS agent_name, count(*) - count(team_id) AS team_id,
                 count(*) - count(hire_date) AS hire_date FROM agent_roster)
         UNPIVOT (v FOR c IN (agent_name, team_id, hire_date))
    UNION ALL
    SELECT 'dim_date', 'not_null(' || c || ')', CAST(v AS BIGINT)
    FROM (SELECT count(*) - count(date_value) AS date_value, count(*) - count(year) AS year,
                 count(*) - count(month) AS month, count(*) - count(month_name) AS month_name,
                 count(*) - count(week_of_year) AS week_of_year, count(*) - count(day_of_week) AS day_of_week,
                 count(*) - count(day_name) AS day_name FROM cal2)
         UNPIVOT (v FOR c IN (date_value, year, month, month_name, week_of_year, day_of_week, day_name))
)
