SELECT * EXCLUDE (received_at) FROM v_messages
