"""Jobs over landed API response pages.

Each source's pages are turned into typed tables: CRM objects and their
derived deletes, contained OData entities, sheet values, analytics reports,
usage series, search results, HR users, survey responses and timesheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table, written
from riverbed.functions import json as J
from riverbed.functions.lenient import (
    clean_header,
    from_epoch_text,
    number_from_variant,
    to_decimal_lenient,
    to_instant_or_date,
)
from riverbed.operators.changes import derive_deletes, scd1
from riverbed.operators.cursors import CursorStore
from riverbed.operators.increments import ts
from riverbed.operators.ordered import with_running_sum
from riverbed.session import in_utc, run_folder
from riverbed.sources.pages import (
    drain_chains,
    latest_records,
    odata_parents,
    page_records,
    parsed_pages,
    snake_case_json,
)


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


@in_utc
def page_drain(spark: SparkSession, root: str) -> DataFrame:
    """Each paged read rebuilt from landed pages, stopping a chain at its first repeated page."""
    return drain_chains(_pages(spark, root)).select("page_id", "source", "work_key", "page_no")


@in_utc
def unwrap_pages(spark: SparkSession, root: str, observation: Observation | None = None) -> DataFrame:
    """One row per record of each page body, bare array or envelope.

    Pass an ``Observation`` to count the pages whose body does not parse.
    """
    recs = page_records(_pages(spark, root), observation)
    return recs.select("page_id", "source", "record_index", F.col("_raw").alias("record_json"))


@in_utc
def add_lineage(spark: SparkSession, root: str, run_ts: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """Each landed record stamped with its source, the ingest time and a stable record id.

    The id is the record's own non-empty string ``id``, else the page's
    address and the record's position: ``source/endpoint/work_key/page_no#index``.
    """
    recs = page_records(_pages(spark, root))
    own = F.when(J.variant_type(J.sub("_rec", "id")) == "STRING", J.get("_rec", ("id",)))
    fallback = F.concat_ws(
        "/", "source", "endpoint", "work_key", F.col("page_no").cast("string")
    )
    record_id = F.when(own.isNotNull() & (own != ""), own).otherwise(
        F.concat(fallback, F.lit("#"), F.col("record_index").cast("string"))
    )
    return recs.select(
        "page_id", "record_index", "source", ts(run_ts).alias("ingested_at"), record_id.alias("record_id")
    )


# ---- CRM objects -----------------------------------------------------------


def _crm_records(pages: DataFrame) -> DataFrame:
    recs = parsed_pages(pages, "crm").select(
        "page_id", "fetched_at", "endpoint", F.posexplode(J.array("_body", "results")).alias("_pos", "_r")
    )
    return recs.withColumn("id", J.text("_r", "id")).withColumn(
        "updated_at", to_instant_or_date(J.text("_r", "updatedAt"))
    )


def _association_ids(rec, kind: str):
    ids = F.transform(J.array(rec, "associations", kind, "results"), lambda a: J.text(a, "id"))
    return F.coalesce(ids, F.array().cast("array<string>"))


def _nullif_blank(c):
    return F.when(c != "", c)


def crm_objects(pages: DataFrame) -> DataFrame:
    """CRM objects, latest version per (endpoint, id) by updatedAt, then later fetch, then greater page."""
    recs = _crm_records(pages).filter(F.col("id").isNotNull())
    version = [F.col("updated_at"), F.col("fetched_at"), F.col("page_id"), -F.col("_pos")]
    latest = latest_records(recs, ["endpoint", "id"], version, F.col("_r"))
    r = F.col("_rec")
    return latest.select(
        "endpoint",
        "id",
        F.col("_o0").alias("updated_at"),
        F.try_variant_get(r, "$.archived", "boolean").alias("archived"),
        _nullif_blank(J.text(r, "properties", "email")).alias("email"),
        _nullif_blank(J.text(r, "properties", "firstname")).alias("firstname"),
        _nullif_blank(J.text(r, "properties", "lastname")).alias("lastname"),
        to_decimal_lenient(number_from_variant(J.sub(r, "properties", "amount"))).alias("amount"),
        _association_ids(r, "companies").alias("company_ids"),
        _association_ids(r, "deals").alias("deal_ids"),
        J.text(r, "archivedAt").alias("_archived_at"),
    )


@in_utc
def crm_objects_ingest(spark: SparkSession, root: str) -> DataFrame:
    """CRM objects from paged envelopes: typed properties, '' as null, association id arrays.

    Each endpoint's objects are upserted into their own table below the run
    folder; archived records also feed the delete flow (``crm_derived_deletes``).
    """
    objects = crm_objects(_pages(spark, root)).drop("_archived_at")
    objects.write.mode("overwrite").partitionBy("endpoint").parquet(run_folder(spark, "crm_objects"))
    return objects


def crm_deletes(pages: DataFrame) -> DataFrame:
    """Delete feed of archived CRM records: the earliest archive cursor per (endpoint, id)."""
    recs = _crm_records(pages).filter(F.col("id").isNotNull())
    archived = F.try_variant_get("_r", "$.archived", "boolean")
    cursor = F.coalesce(to_instant_or_date(J.text("_r", "archivedAt")), F.col("updated_at"))
    return derive_deletes(recs, ["endpoint", "id"], archived, cursor).withColumnRenamed("id", "record_id")


@in_utc
def crm_derived_deletes(spark: SparkSession, root: str) -> DataFrame:
    """A delete feed built from CRM records reported as archived; the archive time is the cursor."""
    return crm_deletes(_pages(spark, root)).select("endpoint", "record_id", "deleted_at")


@in_utc
def crm_contacts_current(spark: SparkSession, root: str) -> DataFrame:
    """Current CRM contacts: upserts and derived deletes applied in sequence order.

    A contact is absent when its latest version is archived or a delete's
    cursor is later than that version's update time.
    """
    pages = _pages(spark, root)
    contacts = crm_objects(pages).filter(F.col("endpoint") == "contacts")
    upserts = contacts.select(
        "id",
        F.col("updated_at").alias("_seq"),
        F.lit(1).alias("_prio"),
        F.coalesce(F.col("archived"), F.lit(False)).alias("is_delete"),
        "updated_at",
        "email",
        "firstname",
        "lastname",
        F.size("company_ids").alias("company_count"),
    )
    archive_time = to_instant_or_date(F.col("_archived_at"))
    deletes = contacts.filter(archive_time.isNotNull()).groupBy("id").agg(F.max(archive_time).alias("deleted_at")).select(
        "id",
        F.col("deleted_at").alias("_seq"),
        F.lit(0).alias("_prio"),
        F.lit(True).alias("is_delete"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("string").alias("firstname"),
        F.lit(None).cast("string").alias("lastname"),
        F.lit(None).cast("int").alias("company_count"),
    )
    changes = upserts.unionByName(deletes)
    current = scd1(
        changes, ["id"], ["_seq", "_prio"], ["is_delete", "updated_at", "email", "firstname", "lastname", "company_count"]
    )
    current = current.filter(~F.col("is_delete"))
    out = current.select("id", "updated_at", "email", "firstname", "lastname", F.col("company_count").cast("int"))
    return written(out, run_folder(spark, "crm_contacts"))


@in_utc
def junction_table(spark: SparkSession, root: str) -> DataFrame:
    """Many-to-many contact-to-company bridge keyed ``<contact>_<company>``."""
    contacts = crm_objects(_pages(spark, root)).filter(F.col("endpoint") == "contacts")
    pairs = contacts.select(F.col("id").alias("contact_id"), F.explode("company_ids").alias("company_id"))
    pairs = pairs.filter(F.col("company_id").isNotNull()).distinct()
    return pairs.withColumn("junction_id", F.concat_ws("_", "contact_id", "company_id"))


# ---- OData contained entities ----------------------------------------------


def _children(parents: DataFrame) -> DataFrame:
    return parents.select(
        "parent_id",
        J.text("_parent", "Name").alias("parent_name"),
        to_instant_or_date(J.text("_parent", "ModifiedAt")).alias("parent_modified_at"),
        F.explode(J.array("_parent", "Children")).alias("_c"),
    ).withColumn("child_id", F.try_variant_get("_c", "$.Id", "bigint"))


@in_utc
def contained_entities_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Contained entity trees flattened to leaf rows carrying every ancestor key.

    The path is Parents/Children/Notes; the key is the whole chain. Leaf
    rows are upserted by that key into the target below the run folder.
    """
    kids = _children(odata_parents(_pages(spark, root)))
    notes = kids.select("parent_id", "child_id", F.explode(J.array("_c", "Notes")).alias("_n"))
    leaves = notes.select(
        F.col("parent_id").alias("Parents_Id"),
        F.col("child_id").alias("Children_Id"),
        F.try_variant_get("_n", "$.Id", "bigint").alias("Id"),
        J.text("_n", "Text").alias("Text"),
    )
    return written(leaves, run_folder(spark, "contained_notes"))


@in_utc
def parent_child_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Each contained child with its parent's key and name."""
    kids = _children(odata_parents(_pages(spark, root)))
    return kids.select(
        "parent_id",
        "child_id",
        "parent_name",
        J.text("_c", "Label").alias("label"),
        to_instant_or_date(J.text("_c", "ModifiedAt")).alias("modified_at"),
    )


@in_utc
def children_of_changed(spark: SparkSession, root: str, since: str = "2024-03-01T00:00:00Z") -> DataFrame:
    """Children of parents changed since a cursor, each given its parent's cursor.

    Unchanged parents' subtrees are not read at all (the filter runs before
    the children are expanded). The greatest parent cursor seen is stored as
    the next cursor.
    """
    parents = odata_parents(_pages(spark, root)).withColumn(
        "_modified", to_instant_or_date(J.text("_parent", "ModifiedAt"))
    )
    top = parents.agg(F.max("_modified").alias("m")).first()["m"]
    CursorStore(spark, run_folder(spark, "cursors_children_of_changed")).save("Parents", top)
    changed = parents.filter(F.col("_modified") > ts(since))
    kids = _children(changed)
    return kids.select(
        "parent_id", "child_id", J.text("_c", "Label").alias("label"), F.col("parent_modified_at").alias("cursor")
    )


@in_utc
def select_where_nested(
    spark: SparkSession,
    root: str,
    parents_modified_since: str = "2024-02-01T00:00:00Z",
    label_contains: str = "review",
) -> DataFrame:
    """A projection and a predicate applied at each nesting level before flattening.

    Parents are filtered on their own fields, children by a higher-order
    filter inside each parent's array, and only then are children expanded.
    """
    parents = odata_parents(_pages(spark, root))
    kept = parents.filter(to_instant_or_date(J.text("_parent", "ModifiedAt")) >= ts(parents_modified_since))
    wanted = F.filter(J.array("_parent", "Children"), lambda c: J.text(c, "Label").contains(label_contains))
    return kept.select(
        "parent_id", J.text("_parent", "Name").alias("parent_name"), F.explode(wanted).alias("_c")
    ).select(
        "parent_id",
        "parent_name",
        F.try_variant_get("_c", "$.Id", "bigint").alias("child_id"),
        J.text("_c", "Label").alias("label"),
    )


# ---- Sheets, reports, usage series, search ----------------------------------


@in_utc
def sheet_values_ingest(spark: SparkSession, root: str, header: bool = True) -> DataFrame:
    """Ragged sheet cell arrays turned into (row, column, value) rows under a cleaned header.

    Short rows pad with '' and cells beyond the header are dropped; the
    first data row is row 2. Without a header row every row is kept whole as
    ``values`` with its 1-based ``row_index``.
    """
    pages = parsed_pages(_pages(spark, root), "sheets")
    grid = pages.select("page_id", "work_key", F.try_variant_get("_body", "$.values", "array<array<string>>").alias("_g"))
    grid = grid.filter(F.col("_g").isNotNull() & (F.size("_g") > 0))
    if not header:
        rows = grid.select("page_id", "work_key", F.posexplode("_g").alias("_r", "values"))
        return rows.select("page_id", "work_key", (F.col("_r") + 1).cast("int").alias("row_index"), "values")
    header_cells = F.transform(
        F.col("_g")[0], lambda h, i: F.named_struct(F.lit("i"), i, F.lit("name"), clean_header(h, i))
    )
    rows = grid.select(
        "page_id", "work_key", header_cells.alias("_h"), F.posexplode(F.slice("_g", 2, 1 << 30)).alias("_r", "_row")
    )
    cells = rows.select("page_id", "work_key", (F.col("_r") + 2).cast("int").alias("row_index"), "_row", F.explode("_h").alias("_col"))
    return cells.select(
        "page_id",
        "work_key",
        "row_index",
        F.col("_col.name").alias("column_name"),
        F.coalesce(F.try_element_at("_row", F.col("_col.i") + 1), F.lit("")).alias("value"),
    )


@in_utc
def report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Positional report dimension and metric arrays mapped to typed columns by their headers."""
    pages = parsed_pages(_pages(spark, root), "analytics")
    staged = pages.select(
        "page_id",
        F.col("work_key").alias("property"),
        F.transform(J.array("_body", "dimensionHeaders"), lambda h: J.text(h, "name")).alias("_dims"),
        F.transform(J.array("_body", "metricHeaders"), lambda h: J.text(h, "name")).alias("_mets"),
        F.posexplode(J.array("_body", "rows")).alias("row_index", "_row"),
    )

    def dim(name: str):
        pos = F.array_position("_dims", name)
        vals = F.transform(J.array("_row", "dimensionValues"), lambda v: J.text(v, "value"))
        return F.when(pos > 0, F.try_element_at(vals, pos.cast("int")))

    def met(name: str):
        pos = F.array_position("_mets", name)
        vals = F.transform(J.array("_row", "metricValues"), lambda v: J.text(v, "value"))
        return F.when(pos > 0, F.try_element_at(vals, pos.cast("int")))

    return staged.select(
        "page_id",
        "property",
        F.col("row_index").cast("int").alias("row_index"),
        F.try_to_date(dim("date"), "yyyyMMdd").alias("date"),
        dim("country").alias("country"),
        dim("deviceCategory").alias("device_category"),
        F.trim(met("activeUsers")).try_cast("bigint").alias("active_users"),
        F.trim(met("sessions")).try_cast("bigint").alias("sessions"),
        F.when(F.trim(met("bounceRate")).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), F.trim(met("bounceRate")))
        .try_cast("double")
        .alias("bounce_rate"),
    )


@in_utc
def series_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """Series-by-date matrices turned into (date, segment, value) rows, stopping at the shorter array."""
    pages = parsed_pages(_pages(spark, root), "usage")
    staged = pages.select(
        "page_id",
        "work_key",
        J.array("_body", "data", "xValues").alias("_x"),
        J.array("_body", "data", "seriesLabels").alias("_labels"),
        F.posexplode(J.array("_body", "data", "series")).alias("series_index", "_s"),
    ).filter(F.col("_x").isNotNull())
    staged = staged.withColumn("_vals", F.try_variant_get("_s", "$", "array<variant>"))
    label = F.try_variant_get(F.try_element_at("_labels", F.col("series_index") + 1), "$[1]", "string")
    points = staged.select(
        "page_id",
        "work_key",
        F.col("series_index").cast("int").alias("series_index"),
        F.coalesce(label, F.lit("Totals")).alias("segment"),
        F.explode(F.arrays_zip(F.col("_x").alias("x"), F.col("_vals").alias("v"))).alias("_p"),
    ).filter(F.col("_p.x").isNotNull() & F.col("_p.v").isNotNull())
    return points.select(
        "page_id",
        "work_key",
        "series_index",
        F.try_to_date(J.variant_text("_p.x"), "yyyy-MM-dd").alias("date"),
        "segment",
        F.try_variant_get("_p.v", "$", "bigint").alias("value"),
    )


@in_utc
def search_results_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Search result pages landed as flat rows, numbered from 0 across pages per query.

    Pages come from the drained chains (a repeated page ends a query's
    read). Each page's offset is a running sum of item counts over the
    query's earlier pages, so numbering needs no window over items.
    The table is replaced as a whole snapshot below the run folder.
    """
    pages = drain_chains(_pages(spark, root).filter(F.col("source") == "search"))
    pages = pages.withColumn("_items", J.array(J.parse("body"), "items")).filter(F.col("_items").isNotNull())
    sized = pages.select("work_key", "page_no", "page_id", "_items", F.size("_items").alias("_n"))
    offset = with_running_sum(sized, ["work_key"], ["page_no", "page_id"], "_n", "_upto")
    items = offset.select(
        F.col("work_key").alias("query"),
        (F.col("_upto") - F.col("_n")).alias("_base"),
        F.posexplode("_items").alias("_i", "_it"),
    )
    out = items.select(
        "query",
        (F.col("_base") + F.col("_i")).cast("int").alias("position"),
        J.text("_it", "id", "videoId").alias("video_id"),
        J.text("_it", "snippet", "title").alias("title"),
        to_instant_or_date(J.text("_it", "snippet", "publishedAt")).alias("published_at"),
        J.text("_it", "snippet", "channelId").alias("channel_id"),
        J.text("_it", "snippet", "description").alias("description"),
    )
    return written(out, run_folder(spark, "search_results"))


# ---- HR users (OData v2) ----------------------------------------------------


def clean_odata_v2(rec):
    """Drop ``__``-prefixed service keys and values that are only a ``__deferred`` link."""
    entries = J.object_entries(rec)
    kept = F.map_filter(
        entries,
        lambda k, v: ~k.startswith("__")
        & ~(J.is_object(v) & J.sub(v, "__deferred").isNotNull() & (F.size(F.map_keys(J.object_entries(v))) == 1)),
    )
    return kept


@in_utc
def hr_users_ingest(spark: SparkSession, root: str) -> DataFrame:
    """OData v2 HR users: service keys and deferred links dropped, epoch-text dates decoded.

    The latest version per user wins (greatest lastModifiedDateTime, then
    later fetch, then greater page); the table is upserted by last_modified.
    """
    pages = parsed_pages(_pages(spark, root), "hr")
    recs = pages.select("page_id", "fetched_at", F.posexplode(J.array("_body", "d", "results")).alias("_pos", "_r"))
    recs = recs.select(
        "page_id", "fetched_at", "_pos", clean_odata_v2(F.col("_r")).alias("_m")
    ).withColumn("user_id", J.variant_text(F.col("_m")["userId"]))
    recs = recs.filter(F.col("user_id").isNotNull()).withColumn(
        "_modified", from_epoch_text(J.variant_text(F.col("_m")["lastModifiedDateTime"]))
    )
    version = [F.col("_modified"), F.col("fetched_at"), F.col("page_id"), -F.col("_pos")]
    latest = latest_records(recs, ["user_id"], version, F.to_variant_object(F.col("_m")))
    r = F.col("_rec")
    out = latest.select(
        "user_id",
        J.text(r, "firstName").alias("first_name"),
        J.text(r, "lastName").alias("last_name"),
        from_epoch_text(J.text(r, "hireDate")).alias("hire_date"),
        F.col("_o0").alias("last_modified"),
        J.text(r, "custom01").alias("custom01"),
    )
    return written(out, run_folder(spark, "hr_users"))


# ---- Survey responses --------------------------------------------------------

# Response metadata keys that are not answers.
SURVEY_METADATA_KEYS = [
    "startDate",
    "endDate",
    "status",
    "progress",
    "duration",
    "finished",
    "recordedDate",
    "locationLatitude",
    "distributionChannel",
    "userLanguage",
]


def survey_responses(pages: DataFrame, exact: bool = False) -> DataFrame:
    """Survey responses, one per responseId (taken from its greatest page), with page and position.

    With ``exact`` numbers keep their spelling and are read with ``exact_text``.
    """
    recs = parsed_pages(pages, "surveys", exact).select(
        "page_id", F.col("work_key").alias("survey_id"), F.posexplode(J.array("_body", "result", "responses")).alias("_pos", "_r")
    )
    recs = recs.withColumn("response_id", (J.exact_text if exact else J.variant_text)(J.sub("_r", "responseId"))).filter(F.col("response_id").isNotNull())
    version = [F.col("page_id"), -F.col("_pos")]
    latest = latest_records(recs.withColumn("_wrap", F.to_variant_object(F.struct("survey_id", "_r"))), ["response_id"], version, F.col("_wrap"))
    return latest.select(
        "response_id",
        F.col("_o0").alias("page_id"),
        (-F.col("_o1")).cast("int").alias("response_index"),
        J.text("_rec", "survey_id").alias("survey_id"),
        J.sub("_rec", "_r").alias("_r"),
    )


def survey_answer_rows(responses: DataFrame) -> DataFrame:
    """Answer rows of survey responses: metadata lifted out, lists expanded element-wise."""
    values = F.map_filter(J.object_entries("_r", "values"), lambda k, v: ~k.isin(SURVEY_METADATA_KEYS))
    entries = responses.select(
        "survey_id", "response_id", J.object_entries("_r", "labels").alias("_labels"), F.explode(values).alias("_k", "_v")
    )
    is_text = F.col("_k").endswith("_TEXT")
    question = F.when(is_text, F.regexp_replace("_k", "_TEXT$", "")).otherwise(F.col("_k"))
    label = F.col("_labels")[F.col("_k")]
    choices = F.when(
        ~is_text & J.is_array("_v"),
        F.arrays_zip(
            J.array("_v").alias("c"),
            F.coalesce(F.try_variant_get(label, "$", "array<variant>"), F.array()).alias("l"),
        ),
    ).otherwise(F.array(F.struct(F.col("_v").alias("c"), label.alias("l"))))
    rows = entries.select(
        "survey_id", "response_id", question.alias("question_id"), is_text.alias("_is_text"), F.explode(choices).alias("_e")
    )
    return rows.filter(F.col("_e.c").isNotNull() | F.col("_is_text")).select(
        "survey_id",
        "response_id",
        "question_id",
        F.when(~F.col("_is_text"), J.variant_text("_e.c")).alias("choice_id"),
        J.variant_text("_e.l").alias("choice_text"),
        F.when(F.col("_is_text"), J.variant_text("_e.c")).alias("text_entry"),
    )


@in_utc
def survey_answers(spark: SparkSession, root: str) -> DataFrame:
    """Survey metadata lifted out of each response's values; other entries become answer rows."""
    return survey_answer_rows(survey_responses(_pages(spark, root)))


@in_utc
def survey_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Answer summary per survey question: count and share of each choice."""
    answers = survey_answers(spark, root).filter(F.col("choice_id").isNotNull())
    counts = answers.groupBy("survey_id", "question_id", "choice_id").agg(F.count("*").alias("answers"))
    totals = counts.groupBy("survey_id", "question_id").agg(F.sum("answers").alias("_total"))
    return counts.join(totals, on=["survey_id", "question_id"]).select(
        "survey_id", "question_id", "choice_id", "answers", (F.col("answers") / F.col("_total")).alias("share")
    )


@in_utc
def snake_case_keys(spark: SparkSession, root: str) -> DataFrame:
    """Survey responses with every object key renamed to snake_case, at any depth."""
    responses = survey_responses(_pages(spark, root))
    return responses.select("page_id", "response_index", snake_case_json(F.to_json("_r")).alias("renamed_json"))


@in_utc
def stringify_complex(spark: SparkSession, root: str) -> DataFrame:
    """Polymorphic survey values as text: strings and nulls pass, other values become compact JSON."""
    responses = survey_responses(_pages(spark, root), exact=True)
    entries = responses.select("response_id", F.explode(J.object_entries("_r", "values")).alias("value_key", "_v"))
    return entries.select("response_id", "value_key", J.exact_text("_v").alias("value_text"))


# ---- Timesheets ---------------------------------------------------------------


def _approval(text):
    """Approval flags: true, yes, 1 and false, no, 0 in any case; anything else is null."""
    t = F.lower(F.trim(text))
    return F.when(t.isin("true", "yes", "1"), F.lit(True)).when(t.isin("false", "no", "0"), F.lit(False))


@in_utc
def explode_children(spark: SparkSession, root: str) -> DataFrame:
    """One row per embedded time record of each user-day, carrying the parent's user and date."""
    pages = parsed_pages(_pages(spark, root), "timesheets").filter(J.is_array("_body"))
    items = pages.select("page_id", F.posexplode(J.array("_body")).alias("item_index", "_item"))
    recs = items.select(
        "page_id", "item_index", "_item", F.posexplode(J.array("_item", "records")).alias("record_index", "_rec")
    )
    return recs.select(
        "page_id",
        F.col("item_index").cast("int").alias("item_index"),
        F.col("record_index").cast("int").alias("record_index"),
        F.try_variant_get("_item", "$.userId", "bigint").alias("user_id"),
        F.try_to_date(J.text("_item", "date"), "yyyy-MM-dd").alias("work_date"),
        F.try_variant_get("_rec", "$.taskId", "bigint").alias("task_id"),
        F.try_variant_get("_rec", "$.time", "int").alias("minutes"),
        J.text("_rec", "comment").alias("comment"),
        F.timestamp_millis(F.try_variant_get("_rec", "$.modified", "bigint")).alias("modified_at"),
        _approval(J.variant_text(J.sub("_item", "approved"))).alias("approved"),
    )

