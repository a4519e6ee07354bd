"""Jobs: each reads the stored tables of a data folder, runs one report or load,
and returns its result as a DataFrame. Every job takes ``(spark, data_dir)``."""
