SELECT msg_offset, reply_id, coalesce(url[1], url[2]) AS pdf_url,
       CASE WHEN reply_id IS NULL THEN 'no_reply' WHEN url[1] IS NOT NULL THEN 'top'
            WHEN url[2] IS NOT NULL THEN 'body' ELSE 'none' END AS url_source
FROM @created_messages
LEFT JOIN (SELECT * FROM @reply_objects
           QUALIFY reply_id = max(reply_id) OVER (PARTITION BY msg_offset)) USING (msg_offset)
