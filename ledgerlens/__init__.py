"""ledgerlens: period-aware banking and price-statistics analytics on Spark.

The package ingests spreadsheet-shaped periodic releases, types them into
monthly and quarterly tables, audits and reconciles them, builds a constrained
star schema and evaluates period-aware measures. Every operator takes and
returns Spark DataFrames or Columns, so Catalyst plans the work and the
cluster runs it.

Subpackages:

* ``functions`` -- Column-level rules: cell trimming, number and serial-date
  parsing, period ends, display formatting.
* ``sources`` -- reading tables, workbook ingest, content fingerprints and
  write-once snapshot storage.
* ``operators`` -- general operators over any entity-by-period table:
  reshaping, reconciliation, audits, guarded roll-ups and measures.
* ``plans`` -- the banking model built from those operators: staging, facts,
  audits, acceptance checks, report datasets and comparative analyses.
* ``streaming`` -- intentionally empty; every input is a stored snapshot.
"""

__all__ = ["functions", "sources", "operators", "plans"]
