"""wagelake: salary and job-listing analytics on Apache Spark.

The package turns scraped job listings and a raw salary dataset into typed
bronze data, normalized silver tables (two dimensions and a fact table) and
published salary marts.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions so that Catalyst can prune columns,
push filters into scans and plan shuffles; Python runs on executors only where
HTML has to be parsed or Unicode text normalized.

Subpackages:

* ``functions`` -- column expressions (number typing, salary text, time, text).
* ``sources``   -- readers, writers, the table catalog and HTML card extraction.
* ``operators`` -- table-level transformations (bronze typing, dimensions,
  marts, listing cleaning, profiling, sketches, graph grouping, models).
* ``plans``     -- whole jobs that chain operators with reads and writes.
* ``streaming`` -- Structured Streaming versions of the ingest and refresh jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
