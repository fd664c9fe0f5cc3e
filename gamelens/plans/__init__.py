"""Jobs over a data folder.

Each public job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that write
output put it under ``gamelens.workspace.job_folder``.  Where SQL can state a job's
result, the module keeps that SQL beside it as a ``*_SQL`` constant (DuckDB dialect,
over views named after the tables) so tests can check the job against it.
"""
