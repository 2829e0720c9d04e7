"""Segment a food-product catalogue by its nutrients with Spark.

The package turns a product table into model-ready feature rows, fits and
applies k-means models, scores them by silhouette, keeps the label history
of earlier runs healthy and loads raw export files, in batch and as streams.
Every job is a plain DataFrame / SQL / MLlib plan; the caller owns the
``SparkSession``.

Layout:

* ``sources``   -- reading tables, parsing export lines, DDL, JDBC.
* ``functions`` -- column expressions: float casts, completeness, tags,
  distances to centres.
* ``operators`` -- reusable DataFrame-to-DataFrame steps: feature mart,
  scoring, Lloyd iterations, silhouette, label and quality reports.
* ``plans``     -- whole jobs that read the stored tables and write results.
* ``streaming`` -- Structured Streaming versions of the ingest, scoring and
  label jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
