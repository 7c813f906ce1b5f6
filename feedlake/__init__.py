"""feedlake: turn raw exchange feeds and change streams into analytics tables on Spark.

The package is organised by role:

* ``sources``   -- reading feed files, tables and SQL results; writing tables and files.
* ``functions`` -- column expressions (code tables, field parsing, JSON, entity values).
* ``operators`` -- DataFrame -> DataFrame building blocks (feed parsing, CDC merge,
  message routing, schema evolution, entities, text transforms).
* ``plans``     -- whole jobs over a folder of tables, each ``(spark, folder) -> DataFrame``.
* ``streaming`` -- the same jobs as Structured Streaming queries with checkpoints.
"""

__version__ = "0.1.0"
