"""hazardlake: food-safety notification analytics on Spark.

The package turns fetched listing pages and XML notification documents into
notification, hazard and country tables, keeps them current through staged
batch and streaming loads, and reports on them by country, hazard, product and
year.  It also relates notifications to GDP and youth-smoking indicators
through joins, histograms and a least-squares regression.

Layout:

* ``functions``  column expressions (text, dates, numbers) and small scalar
  distribution routines used on aggregated results.
* ``sources``    table reading, the versioned table store, listing-page and
  XML-document extraction, staging writes.
* ``operators``  DataFrame-to-DataFrame operators: merge, facts, reports,
  indicators, regression, listing selection.
* ``plans``      multi-step loads and dashboard recomputations.
* ``streaming``  the Structured Streaming load.
* ``jobs``       one function per named query, taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
