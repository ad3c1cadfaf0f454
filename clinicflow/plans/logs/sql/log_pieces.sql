-- Each distinct line with its fields and `entry_line`, the line that finishes its entry.
WITH fields AS (
    SELECT *, regexp_extract(raw_line,
                             '(?s)^(\d{4}-\d\d-\d\d[Tt](?:[01]\d|2[0-3]):\d\d:\d\d)(\.\d+)?'
                                       || '([Zz]|[+-]\d\d:\d\d) (stdout|stderr) ([PF]) (.*)$',
                             ['clock', 'fraction', 'zone', 'stream', 'flag', 'content']) AS m
    FROM (SELECT DISTINCT * FROM log_lines)
), matched AS (
    SELECT *, TRY_CAST(upper(m.clock || left(m.fraction, 7) || m.zone) AS TIMESTAMPTZ) AS stamp
    FROM fields
)
SELECT pod_uid, container, line_no, ingested_at, stamp AS logged_at, m.stream AS log_stream,
       m.content AS content,
       min(line_no) FILTER (m.flag = 'F')
           OVER (PARTITION BY pod_uid, container, m.stream ORDER BY line_no DESC) AS entry_line
FROM matched WHERE stamp IS NOT NULL
UNION ALL
SELECT pod_uid, container, line_no, ingested_at, ingested_at, NULL, raw_line, line_no
FROM matched WHERE stamp IS NULL
