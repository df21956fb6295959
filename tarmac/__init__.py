"""tarmac: refresh a master table from delivered CSV feeds on Apache Spark.

The library reads landed feed records (or raw CSV files), binds columns by
header name, parses and validates fields, reports rejected records and
parse warnings, replaces a staging table, and applies a change-aware upsert
(a type-1 slowly changing dimension with audit columns) to a master table
that is published as immutable, numbered snapshots.

Sub-packages:

* ``tarmac.functions`` -- column expressions (strict number parsing, NULL and
  case rules, province derivation).
* ``tarmac.sources`` -- feed tables, CSV files, JDBC tables and snapshots.
* ``tarmac.operators`` -- typed ingest, diagnostics, counts, the merge and
  its parts, surrogate keys.
* ``tarmac.plans`` -- whole refresh runs (one snapshot date, replays, CSV
  runs) and the named jobs that run them over a folder of tables.
* ``tarmac.streaming`` -- Structured Streaming versions of ingest and refresh.
"""

__version__ = "0.1.0"
