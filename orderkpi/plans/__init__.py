"""Reports and batch jobs. Each report is a DataFrame -> DataFrame function
over cleaned tables, plus a runner of the same name taking (spark, data_dir)
that reads the landed tables from ``data_dir``."""
