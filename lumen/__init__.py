"""lumen: labelled image, video-feature and ratings analytics on Spark.

Every job takes DataFrames (or a folder of Parquet tables) and returns
DataFrames.  The heavy lifting is declared with the DataFrame API so Catalyst
can prune columns, push filters into the Parquet scan and plan partial
aggregates; Python runs inside tasks only where pixels, descriptor matrices or
model weights need NumPy.

Layout:

* ``lumen.sources``   -- readers and parsers for raw tables and written files
* ``lumen.functions`` -- column expressions (vectors, hashing, JSON, pixels)
* ``lumen.operators`` -- DataFrame -> DataFrame building blocks
* ``lumen.plans``     -- whole jobs over a folder of tables, one per result
* ``lumen.streaming`` -- Structured Streaming forms of the scoring jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
