SELECT word, polarity FROM v_lexicon
