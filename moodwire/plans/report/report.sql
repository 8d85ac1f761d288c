SELECT * FROM v_report
