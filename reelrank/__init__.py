"""reelrank: film catalog analytics and same-genre recommendations on Apache Spark.

The package turns a staged catalog CSV export and recorded metadata-service
responses into typed raw tables, a movie dimension, content features and a
ranked table of similar movies, plus data-quality checks and dashboard queries.

Layout:

- ``functions``: column expressions (CSV field splitting, strict number and
  date parsing, JSON payload flattening, genre and runtime features, text keys).
- ``sources``: readers and writers for the raw landing data and the warehouse.
- ``operators``: reusable DataFrame operators (same-group top-k, checks,
  dashboards, sketches, graph scores, history, learning).
- ``plans``: the models and the batch jobs that chain them.
- ``streaming``: Structured Streaming versions of the ingest and lookup jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
