SELECT line FROM v_lines
