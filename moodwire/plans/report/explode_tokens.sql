SELECT id, token_no, word FROM v_tokens
