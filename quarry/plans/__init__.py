"""Named jobs.  Each job takes ``(spark, base_dir)``, reads the tables it
needs from ``base_dir`` and returns its result DataFrame."""
