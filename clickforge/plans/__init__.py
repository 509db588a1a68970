"""Jobs over the stored clickstream tables, one function of (spark, data_dir) each."""
