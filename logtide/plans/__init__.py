"""Named queries: each takes ``(spark, folder)``, reads the log tables of that
folder and returns the result DataFrame without collecting it."""
