"""Predefined queries over a data folder with default parameters, each a function of `(spark, data_dir)`.

Queries that write data use scratch folders under `spark.checkpoint.dir`; to keep the output, call the underlying job
with your own folder. Each module has a matching `<module>_sql` with reference implementations in plain DuckDB SQL,
which are not designed to scale. The tests compare the results of the two.
"""
