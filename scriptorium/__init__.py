"""scriptorium: turn collections of PDFs, images, audio and video into a
queryable table of text, on Spark.

Subpackages:

* ``functions``: column expressions (paths, routes, ids, labels, text).
* ``sources``: input tables, the ledger, the store of raw files.
* ``backends``: the models and codecs that extraction calls.
* ``operators``: DataFrame-to-DataFrame steps (admission, extraction,
  backlog, merge, updates, reports, audits).
* ``plans``: whole batch pipelines (backfill, ingest).
* ``streaming``: the same pipelines as Structured Streaming queries.
* ``jobs``: ready-to-run jobs over a folder of input tables.
"""
