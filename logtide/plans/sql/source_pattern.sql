SELECT * FROM text_records WHERE regexp_full_match(topic, 'yell.*')
