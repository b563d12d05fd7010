"""End-to-end jobs and the named queries built from the operators.

- ``jobs``        the connected pipeline: ingestion, end-of-day load, analytics, daily run, upserts
- ``ingestion``   queries over the raw feed-line tables (parsing, quarantine, feed quality)
- ``eod``         version resolution and correction reports over the landed event table
- ``loads``       the end-of-day load into day-partitioned folders, reloads and upserts
- ``enrichment``  moving averages, closes, as-of enrichment and the daily enrichment jobs
- ``reports``     bars, spreads, top symbols and sketches
- ``streams``     the streaming versions, run to the end of the available input
- ``sql``         reference SQL stating what each exact query returns
- ``common``      shared inputs of the queries (corrected tables, staging)
"""
