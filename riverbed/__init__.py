"""riverbed: incremental ingestion and change application on Apache Spark.

The library turns landed raw data (change feeds, API response pages, export
archives, HL7 v2 files, FHIR bundles, DICOM JSON, historian tag values) into
typed tables, selects new and late rows by cursor, keeps append-only,
current-state (SCD 1) and full-history (SCD 2) tables up to date, and computes
time-series and product-analytics reports on the result.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
