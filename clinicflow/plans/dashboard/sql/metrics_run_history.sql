WITH flagged AS (
    SELECT *, coalesce(total_events < lag(total_events) OVER (ORDER BY msg_offset), true) AS opens
    FROM @metric_messages_parse
    WHERE total_events IS NOT NULL
)
SELECT run_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS readings,
       arg_min(arrival_ts, msg_offset) AS started_at,
       arg_max(total_events, msg_offset) AS final_total,
       (sum(final_total) OVER (ORDER BY run_no))::BIGINT AS lifetime_total
FROM (SELECT *, (sum(opens::INT) OVER (ORDER BY msg_offset))::BIGINT AS run_no FROM flagged)
GROUP BY run_no
