-- Every message, decoded. An invalid one has null fields.
WITH parsed AS (
    SELECT msg_id, make_timestamp(epoch_us(received_at)) AS received_at,
           CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS doc
    FROM tweet_messages
), typed AS (
    SELECT *, try_cast(doc ->> 'id' AS BIGINT) AS id, try_cast(doc ->> 'retweets' AS INTEGER) AS retweets,
           CASE WHEN regexp_full_match(doc ->> 'date', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN make_timestamp(epoch_us(try_cast(doc ->> 'date' AS TIMESTAMPTZ))) END AS date
    FROM parsed
), checked AS (
    SELECT *, id IS NOT NULL AND json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
              AND (date IS NOT NULL OR (doc ->> 'date') IS NULL)
              AND (retweets IS NOT NULL AND json_type(doc, '$.retweets') IN ('BIGINT', 'UBIGINT')
                   OR (doc ->> 'retweets') IS NULL)
              AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, ['$.name', '$.text', '$.country', '$.hashtags']))
              AS valid
    FROM typed
)
SELECT msg_id, received_at, valid, if(valid, id, NULL) AS id, if(valid, date, NULL) AS date,
       if(valid, doc ->> 'name', NULL) AS name, if(valid, doc ->> 'text', NULL) AS text,
       if(valid, retweets, NULL) AS retweets, if(valid, doc ->> 'country', NULL) AS country,
       if(valid, doc ->> 'hashtags', NULL) AS hashtags
FROM checked
