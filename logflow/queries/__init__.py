"""Reports as functions of ``(spark, tables_dir)``, one per named query."""
