"""End-to-end jobs taking ``(spark, data_dir)``: read stored tables, run operators, write results."""
