"""Jobs over the landed tables: each takes ``(spark, tables_dir)``, reads the
tables it needs from that folder and returns a DataFrame.  Parameters have
the tracker's defaults and can be passed by keyword."""
