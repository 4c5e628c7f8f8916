SELECT ticket_id, CAST(batch_id AS INTEGER) AS batch_id, TRY_CAST(date_key AS INTEGER) AS date_key,
       TRY_CAST(service_id AS INTEGER) AS service_id, TRY_CAST(team_id AS INTEGER) AS team_id,
       TRY_CAST(agent_id AS INTEGER) AS agent_id, priority, status, created_ts, resolved_ts,
       TRY_CAST(resolution_minutes AS INTEGER) AS resolution_minutes,
       TRY_CAST(reopened_flag AS TINYINT) AS reopened_flag, TRY_CAST(csat_score AS TINYINT) AS csat_score
FROM raw_tickets
