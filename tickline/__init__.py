"""tickline: trade-and-quote analytics on Spark.

The package turns raw exchange submissions (CSV and JSON lines) into a typed
event table, resolves resubmitted events to one version each, and enriches
every quote with the last trade, a 30-minute moving average and the movement
from the previous close.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans the whole
chain; only the ``sources`` and ``plans`` modules read or write files.

Sub-packages:

- ``functions``  column expressions: strict value parsing, time arithmetic
- ``sources``    table, text-file and partitioned Parquet sources and sinks
- ``operators``  ingestion, corrections, time-series windows, analytics
- ``plans``      end-to-end jobs and the named queries built from them
- ``streaming``  Structured Streaming versions of ingestion and analytics
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
