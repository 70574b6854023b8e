SELECT '[text]: ' || coalesce(record_key, 'null') || ', ' || coalesce(value, 'null') AS line FROM text_records
