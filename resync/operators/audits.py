"""Data-quality audits of the landed documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resync.functions.custom_fields import INTEGER_TEXT
from resync.functions.text import RACE_RELABEL_RULES, SOURCE_RACE_CATEGORIES, relabel
from resync.operators.responses import usable_documents

# The coded custom fields a sync decodes.
CODED_FIELD_IDS = (19, 12, 7, 8, 9)


def unknown_code_audit(responses: DataFrame, field_ids=CODED_FIELD_IDS) -> DataFrame:
    """Coded custom-field entries of usable latest documents that cannot be decoded.

    Reasons, first that applies: ``null_value``, ``not_integer``,
    ``null_options``, ``unknown_code``.  Columns: ``path, position`` (1-based
    index in ``customFields``), ``custom_field_id, assigned_value, reason``.
    """
    entries = usable_documents(responses).select(
        "path", F.posexplode(F.col("doc")["customFields"]).alias("pos", "e"))
    e = F.col("e")
    value = e["assignedValue"]
    options = e["customField"]["availableValues"]
    code = F.when(value.rlike(INTEGER_TEXT), value.try_cast("bigint"))
    known = F.coalesce(F.exists(options, lambda o: o["id"] == code), F.lit(False))
    reason = (F.when(value.isNull(), "null_value")
               .when(code.isNull(), "not_integer")
               .when(options.isNull(), "null_options")
               .when(~known, "unknown_code"))
    return (entries.where(e["customFieldId"].isin(*field_ids))
                   .select("path", (F.col("pos") + 1).alias("position"),
                           e["customFieldId"].alias("custom_field_id"),
                           value.alias("assigned_value"), reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))


def unmapped_race_labels(responses: DataFrame, categories=SOURCE_RACE_CATEGORIES,
                         rules=RACE_RELABEL_RULES) -> DataFrame:
    """Reported race names outside the source categories: documents holding each, and its label."""
    names = F.array_distinct(F.transform(F.col("doc")["selfReportedRaces"], lambda x: x["reportedRaceName"]))
    per_doc = usable_documents(responses).select("path", F.explode(names).alias("race_name"))
    return (per_doc.where(F.col("race_name").isNotNull() & ~F.col("race_name").isin(*categories))
                   .groupBy("race_name").agg(F.count(F.lit(1)).alias("documents"))
                   .withColumn("label", relabel("race_name", rules)))


def field_option_lists(responses: DataFrame) -> DataFrame:
    """The different option lists that documents carry: ``fid, lists, documents``.

    ``lists`` has every list that one document shows for the custom field, nearly always one.  Each
    document counts once for a field, in the row that has exactly its lists.
    """
    entries = F.filter(F.col("doc")["customFields"], lambda e: e["customField"]["availableValues"].isNotNull())
    fids = F.array_distinct(F.transform(entries, lambda e: e["customFieldId"]))
    lists = lambda fid: F.array_distinct(F.transform(
        F.filter(entries, lambda e: e["customFieldId"] == fid), lambda e: e["customField"]["availableValues"]))
    fields = F.transform(fids, lambda fid: F.struct(fid.alias("fid"), lists(fid).alias("lists")))
    return (usable_documents(responses).select("path", F.inline(fields))
            .groupBy("fid", "lists").agg(F.count("path").alias("documents")))


def catalog_option_drift(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Option lists carried in documents compared with the catalog, by option id.

    Kinds: ``renamed`` (id in both, names differ), ``extra_in_document`` (id
    only in the document) and ``missing_in_document`` (id only in the
    catalog).  ``documents`` counts distinct paths showing each finding.

    Most documents carry the same lists, so these are counted first and each
    different one is compared once.  Its options, and the ids that only the
    catalog has, are joined to the catalog's options on (field, option id).
    """
    cat = (catalog.where(F.col("available_values").isNotNull())
                  .select(F.col("custom_field_id").alias("fid"),
                          F.transform("available_values", lambda c: c["id"]).alias("cat_ids"),
                          "available_values"))
    cat_options = cat.select("fid", F.explode("available_values").alias("c"), F.lit(True).alias("_in_catalog")).select(
        "fid", F.col("c")["id"].alias("option_id"), F.col("c")["name"].alias("catalog_name"), "_in_catalog")
    carried = (field_option_lists(responses).join(cat.select("fid", "cat_ids"), "fid")
               .select("fid", "cat_ids", "documents", F.sha2(F.to_json("lists"), 256).alias("shown"),
                       F.explode("lists").alias("doc_opts")))

    def option(option_id: Column, name: Column, in_document: bool) -> Column:
        return F.struct(option_id.alias("option_id"), name.alias("document_name"), F.lit(in_document).alias("_in_document"))

    missing = F.array_except("cat_ids", F.transform("doc_opts", lambda o: o["id"]))
    options = F.concat(F.transform("doc_opts", lambda o: option(o["id"], o["name"], True)),
                       F.transform(missing, lambda i: option(i, F.lit(None).cast("string"), False)))
    kind = (F.when(~F.col("_in_document"), F.when(F.col("_in_catalog"), "missing_in_document"))
             .when(F.col("_in_catalog").isNull(), "extra_in_document")
             .when(~F.col("document_name").eqNullSafe(F.col("catalog_name")), "renamed"))
    found = (carried.select("fid", "shown", "documents", F.inline(options))
                    .join(cat_options, ["fid", "option_id"], "left")
                    .withColumn("kind", kind).where(F.col("kind").isNotNull()))
    finding = [F.col("fid").alias("custom_field_id"), "option_id", "kind", "document_name"]
    # A document whose lists show a finding twice counts once.
    once = found.groupBy(*finding, "shown", "documents").agg(F.first("catalog_name", ignorenulls=True).alias("catalog_name"))
    return (once.groupBy("custom_field_id", "option_id", "kind", "document_name")
                .agg(F.first("catalog_name", ignorenulls=True).alias("catalog_name"),
                     F.sum("documents").alias("documents")))


ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
YEAR_ONLY = r"^[0-9]{4}\z"


def dob_class(payload="payload", doc="doc"):
    """Format class of a document's ``dateOfBirth``; absent and null keys are told apart.

    Only documents whose parsed ``dateOfBirth`` is NULL need the key list of
    the raw payload, so the second look at the JSON is limited to them.
    """
    d = F.col(doc)["dateOfBirth"]
    present = F.array_contains(F.json_object_keys(F.col(payload)), "dateOfBirth")
    valid_date = F.try_to_date(F.substring(d, 1, 10), "yyyy-MM-dd").isNotNull()
    return (F.when(d.isNull(), F.when(present, "null").otherwise("absent"))
             .when(d == "", "empty")
             .when(d.rlike(ISO_TIMESTAMP) & valid_date, "iso_timestamp")
             .when(d.rlike(ISO_DATE) & valid_date, "iso_date")
             .when(d.rlike(YEAR_ONLY), "year_only")
             .otherwise("other"))


def dob_validity_report(responses: DataFrame) -> DataFrame:
    """Documents per birth-date format class, over usable latest documents."""
    return (usable_documents(responses).groupBy(dob_class().alias("dob_class"))
            .agg(F.count(F.lit(1)).alias("documents")))
