SELECT * EXCLUDE (row_no) FROM v_fields
