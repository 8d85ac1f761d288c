SELECT id, text, name FROM v_fields
