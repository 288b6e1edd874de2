"""Built-in jobs that run on a snapshot directory, each called as ``job(spark, data_dir)``.

Jobs never modify the snapshot. They write all output under ``out_dir`` or, if it is omitted, to a
temporary directory that lasts for the lifetime of the application. Where a job's result can be
expressed in DuckDB SQL, a sibling ``*_sql`` module defines a reference query named after the job,
and the tests compare the two.
"""
