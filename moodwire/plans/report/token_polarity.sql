SELECT id, token_no, word, polarity FROM v_tokens
