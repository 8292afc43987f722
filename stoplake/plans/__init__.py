"""Predefined queries over a data directory (see ``sources.tables``). Each is ``name(spark, data_dir) -> DataFrame``.

Plans that run a full job use scratch paths on shared storage; call the job directly to choose the paths. The
``*_sql`` modules provide independent reference implementations in DuckDB SQL, and the tests compare the results.
"""
