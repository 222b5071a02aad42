"""Complete jobs.  Each takes a SparkSession and the folder holding the tables
(``<base>/<table>.parquet``) and returns the report as a DataFrame; nothing is
collected to the driver."""
