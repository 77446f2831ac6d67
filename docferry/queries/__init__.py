"""Predefined reports and load jobs for a vendor and invoice database.

Each query takes a Spark session and a data directory containing one `NAME.parquet` per table. The
queries demonstrate the operators and jobs with realistic parameters. Those that write output use a
new directory under `spark.checkpoint.dir` and return the data read back from it.

Each module has a companion `_sql` module with equivalent DuckDB SQL for every query that SQL can
express. The tests compare their results.
"""
