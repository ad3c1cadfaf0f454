WITH joined AS (
    SELECT pod_uid, container, entry_line, log_stream, arg_max(logged_at, line_no) AS logged_at,
           arg_max(ingested_at, line_no) AS ingested_at, count(*) AS pieces,
           string_agg(content, '' ORDER BY line_no) AS whole
    FROM @log_pieces
    WHERE entry_line IS NOT NULL
    GROUP BY ALL
), parsed AS (
    SELECT *, CASE WHEN json_valid(whole) THEN whole::JSON END AS lenient,
           CASE WHEN len(json_keys(lenient)) = list_unique(json_keys(lenient)) THEN lenient END
               AS obj
    FROM joined
)
SELECT pod_uid, container, entry_line AS line_no, logged_at, ingested_at,
       CASE WHEN json_type(obj, 'stream') = 'VARCHAR' THEN obj ->> 'stream' ELSE log_stream END
           AS log_stream,
       CASE WHEN json_type(obj, 'log') = 'VARCHAR' THEN obj ->> 'log' ELSE whole END AS message,
       pieces
FROM parsed
