"""Job and report entry points, each taking a Spark session and a directory of input tables.

Jobs that write data also take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each module has a `<module>_sql` counterpart with equivalent DuckDB SQL,
used as a reference implementation in tests.
"""
