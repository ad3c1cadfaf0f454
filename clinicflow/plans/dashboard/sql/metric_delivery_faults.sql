SELECT msg_offset, arrival_ts, total_events,
       CASE WHEN step = 0 THEN 'repeated' ELSE 'gap' END AS fault,
       greatest(step - 1, 0) AS readings_lost
FROM (SELECT *, total_events - lag(total_events) OVER (ORDER BY msg_offset) AS step
      FROM @metric_messages_parse
      WHERE total_events IS NOT NULL)
WHERE step = 0 OR step > 1
