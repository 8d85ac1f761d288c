WITH rejects AS (
    SELECT msg_id, m.received_at, value, try(decode(value)) AS payload, if(json_valid(payload), payload, NULL) AS doc
    FROM v_messages m JOIN tweet_messages USING (msg_id) WHERE NOT valid
)
SELECT received_at::DATE AS arrival_day,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN payload IS NULL THEN 'not_utf8'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
            WHEN (doc ->> 'id') IS NULL THEN 'no_id'
            ELSE 'bad_field' END AS reason,
       count(*) AS n_messages, min(msg_id) AS first_msg_id
FROM rejects GROUP BY ALL
