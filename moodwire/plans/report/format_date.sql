SELECT id, date FROM v_fields
