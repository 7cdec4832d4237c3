"""Incident analytics on Spark.

The package turns raw, text-only extracts of police complaints, restaurant
inspections, property sales, station weather and neighborhood polygons into
count reports, field-quality profiles, daily trend series, neighborhood
assignments and statistical comparisons.  Every job is a DataFrame plan: the
work is partitioned and shuffled by Spark, and only small, bounded results
(a few hundred rows of statistics at most) are handled by pandas inside tasks.

Layout:

- ``sources``: readers with explicit schemas, writers, count-file text format,
  slice-line repair.
- ``functions``: column expressions (date parsing, offense level, seasons,
  quality rules) and small numeric helpers.
- ``operators``: DataFrame-to-DataFrame transforms (counts, quality labels,
  deduplication, point-in-polygon assignment, reshaping, series, statistics).
- ``plans``: the named jobs, each taking ``(spark, data_dir)``.
- ``streaming``: incremental versions of jobs over a landing folder.
"""

__version__ = "0.1.0"
