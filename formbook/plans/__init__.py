"""Racing jobs composed from the operators: staging, the runner spine, feature families,
marts, reports and models.  Each job with the signature ``(spark, source_dir)`` reads the raw
feeds of ``source_dir`` and returns a DataFrame."""
