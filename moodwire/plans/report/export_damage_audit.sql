SELECT id,
       len(regexp_extract_all(concat(country, hashtags), ','))::INTEGER AS extra_commas,
       (len(regexp_extract_all(concat(country, hashtags), '[\r\n]'))
        + len(regexp_extract_all(concat(text, name), '\r'))
        - len(regexp_extract_all(concat(text, ' ', name), '\n\r')))::INTEGER AS line_breaks,
       len(regexp_extract_all(concat(text, name, country, hashtags), '[\[\])]'))::INTEGER AS lost_chars
FROM v_posts
WHERE len(tokens) > 0 AND extra_commas + line_breaks + lost_chars > 0
