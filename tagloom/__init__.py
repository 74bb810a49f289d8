"""tagloom: Spark jobs that assemble labelled image datasets and enrich image, text and audio tables.

Every public function takes and returns Spark DataFrames (or Columns) and stays lazy; the
``plans`` package holds the end-to-end jobs, each a function of ``(spark, root)`` where
``root`` is the folder holding the input tables as ``<name>.parquet``.
"""

__version__ = "0.1.0"
