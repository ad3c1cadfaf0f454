SELECT msg_offset, arrival_ts, payload FROM metric_messages WHERE payload <> ''
