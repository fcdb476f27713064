"""innflow: hotel-listing crawl to silver and gold tables, as Spark jobs.

The package turns raw crawl pages (nested page records holding a list of room
offers) into a cleaned, typed offers table ("silver"), three insert-only
reporting tables ("gold"), and data-quality reports about every step.

Layout:

* ``functions``  column expressions (lenient casts, labels, rounding)
* ``sources``    table folders, landing listings, JSON crawl documents
* ``operators``  DataFrame -> DataFrame building blocks (flatten, quality,
                 reports, ranking, insert-if-absent)
* ``plans``      whole jobs: silver build, gold loads, audits, diagnostics
* ``streaming``  the same cleaning and reports as Structured Streaming
"""

__version__ = "0.1.0"
