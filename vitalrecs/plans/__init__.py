"""Named reports, each a function of a session and the folder holding the tables.

* ``record_reports`` -- filters, counts, ratios, rankings, calendar counts,
  deduplication, audits, the approximate ranking and clustering over
  ``death_records``.
* ``cohort_reports`` -- cohort tagging, cohort shares, the manner matrix,
  cohort cause rankings, overlaps and membership counts.
* ``file_reports`` -- loads, ingest, quarantine and audits of the raw line
  files, header-named files, and reports computed straight from raw lines.
* ``exports`` -- CSV export, its read-back, and the text cause reports.
* ``reference_sql`` -- plain SQL stating what each deterministic report
  returns, used to check the Spark plans against a second engine.
* ``catalog`` -- every report by name.
"""
