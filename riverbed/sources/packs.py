"""Source packs: the tables each landed source provides, with keys, cursor and ingestion mode.

A pack declares, per table, the job that builds it from landed data and the
metadata change application needs. ``source_catalog`` lists them as a table,
optionally filtered by a regular expression on the table name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


@dataclass(frozen=True)
class PackTable:
    """One table a source pack provides: the job that builds it and its keys, cursor and mode."""

    pack: str
    table: str
    job: str
    primary_keys: tuple[str, ...]
    cursor_field: str | None
    ingestion_type: str


PACK_TABLES = [
    PackTable("change_feed", "users", "riverbed.plans.changes.cdc_current_state", ("record_key",), "seq_ts", "cdc"),
    PackTable("change_feed", "orders", "riverbed.plans.changes.cdc_current_state_with_deletes", ("record_key",), "seq_ts", "cdc_with_deletes"),
    PackTable("change_feed", "messages", "riverbed.plans.changes.message_current_state", ("message_id",), "seq_ts", "cdc"),
    PackTable("products", "products", "riverbed.plans.changes.snapshot_current_state", ("product_id",), None, "snapshot"),
    PackTable("crm", "objects", "riverbed.plans.pages.crm_objects_ingest", ("endpoint", "id"), "updatedAt", "cdc_with_deletes"),
    PackTable("crm", "contacts", "riverbed.plans.pages.crm_contacts_current", ("id",), "updatedAt", "cdc_with_deletes"),
    PackTable("odata", "Parents/Children/Notes", "riverbed.plans.pages.contained_entities_ingest", ("Parents_Id", "Children_Id", "Id"), "ModifiedAt", "cdc"),
    PackTable("sheets", "sheet_values", "riverbed.plans.pages.sheet_values_ingest", ("page_id", "row_index", "column_name"), None, "snapshot"),
    PackTable("analytics", "report", "riverbed.plans.pages.report_rows", ("page_id", "row_index"), "date", "cdc"),
    PackTable("usage", "active_users", "riverbed.plans.pages.series_to_rows", ("page_id", "series_index", "date"), "date", "cdc"),
    PackTable("search", "search", "riverbed.plans.pages.search_results_ingest", ("query", "position"), None, "snapshot"),
    PackTable("hr", "User", "riverbed.plans.pages.hr_users_ingest", ("user_id",), "lastModifiedDateTime", "cdc"),
    PackTable("surveys", "survey_responses", "riverbed.plans.pages.survey_answers", ("survey_id", "response_id"), None, "append"),
    PackTable("timesheets", "timetrack", "riverbed.plans.pages.explode_children", ("page_id", "item_index", "record_index"), "date", "append"),
    PackTable("events", "product_events", "riverbed.plans.analytics.append_only_ingest", ("uuid",), "server_upload_time", "append"),
    PackTable("exports", "events", "riverbed.plans.exports.event_export_ingest", ("path", "member", "line_no"), "server_upload_time", "append"),
    PackTable("exports", "ndjson_events", "riverbed.plans.exports.ndjson_export_ingest", ("insert_id",), "time", "cdc"),
    PackTable("exports", "install_reports", "riverbed.plans.exports.csv_report_ingest", ("path", "row_number"), "event_time", "cdc"),
    PackTable("exports", "survey_responses", "riverbed.plans.exports.survey_export_ingest", ("path", "member", "response_id"), None, "append"),
    PackTable("hl7_v2", "observations", "riverbed.plans.hl7.hl7_observations", ("path", "message_index", "segment_index"), "create_time", "append"),
    PackTable("hl7_v2", "patients", "riverbed.plans.hl7.hl7_patients", ("path", "message_index"), "create_time", "append"),
    PackTable("hl7_v2", "segment_tables", "riverbed.plans.hl7.hl7_all_segment_tables", ("segment_type",), None, "snapshot"),
    PackTable("fhir", "Patient", "riverbed.plans.clinical.fhir_patients", ("patient_id",), "lastUpdated", "cdc"),
    PackTable("fhir", "Observation", "riverbed.plans.clinical.fhir_observations", ("observation_id",), "lastUpdated", "cdc"),
    PackTable("dicomweb", "instances", "riverbed.plans.clinical.dicom_instance_table", ("sop_instance_uid",), "study_date", "cdc"),
    PackTable("dicomweb", "series", "riverbed.plans.clinical.dicom_series", ("series_instance_uid",), "study_date", "cdc"),
    PackTable("dicomweb", "studies", "riverbed.plans.clinical.dicom_studies", ("study_instance_uid",), "study_date", "cdc"),
    PackTable("historian", "recorded", "riverbed.plans.historian.recorded_values_ingest", (), "timestamp", "append"),
    PackTable("historian", "current_values", "riverbed.plans.historian.latest_values", ("tag_webid",), None, "snapshot"),
    PackTable("historian", "interpolated", "riverbed.plans.historian.interpolate_series", ("tag_webid", "ts"), None, "append"),
    PackTable("historian", "asset_hierarchy", "riverbed.plans.historian.asset_hierarchy", ("element_id",), None, "snapshot"),
    PackTable("historian", "event_frames", "riverbed.plans.historian.overlapping_frames", ("frame_id", "element_id"), None, "append"),
]

CATALOG_SCHEMA = StructType(
    [
        StructField("namespace", ArrayType(StringType()), False),
        StructField("tableName", StringType(), False),
        StructField("primary_keys", ArrayType(StringType())),
        StructField("cursor_field", StringType()),
        StructField("ingestion_type", StringType()),
        StructField("job", StringType()),
    ]
)


def source_catalog(spark: SparkSession, search: str | None = None) -> DataFrame:
    """The tables the packs provide, with namespace, keys, cursor and mode; ``search`` filters names by regex."""
    rows = [([t.pack], t.table, list(t.primary_keys), t.cursor_field, t.ingestion_type, t.job) for t in PACK_TABLES]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    return df.filter(F.col("tableName").rlike(search)) if search else df


def run_pack_table(spark: SparkSession, root: str, pack: str, table: str) -> DataFrame:
    """Build one pack table from the landed data in ``root``."""
    import importlib

    for t in PACK_TABLES:
        if t.pack == pack and t.table == table:
            module, name = t.job.rsplit(".", 1)
            return getattr(importlib.import_module(module), name)(spark, root)
    raise KeyError(f"no table {table!r} in pack {pack!r}")
