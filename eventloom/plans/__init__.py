"""Query plans: the named jobs, each a function of (spark, data_dir) that reads the tables and returns a DataFrame."""
