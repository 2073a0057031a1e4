"""Jobs of ``(spark, data_dir)``: read the retail tables, compose operators, write reports."""
