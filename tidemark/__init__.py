"""tidemark: keep analytical tables correct as their data changes, on Spark.

The package is organised by concern:

* ``sources``   - reading raw tables and seeds, the managed-table writer, schema tools
* ``operators`` - incremental kinds, type-2 history, audits, diffs, interval coverage, metrics
* ``functions`` - column-level helpers (surrogate keys, null-safe arithmetic, time variables)
* ``plans``     - the restaurant warehouse models and the runnable jobs built from the above
* ``streaming`` - Structured Streaming versions of the incremental kinds
"""

__version__ = "0.1.0"
