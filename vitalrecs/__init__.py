"""vitalrecs: cohort analysis of coded death records on Spark.

The package loads several delimited layouts of death records into one typed
table, matches records to demographic cohorts that may overlap, and computes
conditional proportions, grouped shares, ranked cause distributions and
calendar counts. Every operation is a DataFrame-to-DataFrame function, so
Catalyst plans each report as one job over the fact table.

Sub-packages:

* ``functions`` -- column expressions: line splitting, strict integer parsing,
  report-line formatting.
* ``sources`` -- readers and writers: positional layouts, header files,
  cohort files, CSV export and text reports.
* ``operators`` -- filters, cohort bands and tagging, counts, ratios,
  ranking positions, deduplication, sketches and clustering.
* ``plans`` -- the named reports, each a function of ``(spark, data_dir)``.
* ``streaming`` -- incremental versions of the reports and the ingest.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
