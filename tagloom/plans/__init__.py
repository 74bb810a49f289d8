"""End-to-end jobs. Each job is a function of ``(spark, root)`` that reads the input tables
from ``root`` and returns its result as a DataFrame; jobs that store results write them under
the session's shared checkpoint folder and return the stored table."""
