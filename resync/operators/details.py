"""Contact details in person documents: emails, phones and addresses.

Documents hold these sections only when a lookup asked for them, so the newest
document of a contact may say nothing about its emails while an older one does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resync.functions.text import strip
from resync.operators.identity import external_identifiers
from resync.operators.responses import with_document
from resync.plans.newest import newest_documents

ADDRESS_PARTS = ("addressLine1", "addressLine2", "city", "stateOrProvince", "zipOrPostalCode", "countryCode")
# Per section: the keys that make up its value, and the key of the consent to be contacted.
SECTIONS = {
    "emails": (("email",), "subscriptionStatus"),
    "phones": (("phoneNumber",), "phoneOptInStatus"),
    "addresses": (ADDRESS_PARTS, None),
}


def _section(name: str) -> T.StructField:
    parts, consent = SECTIONS[name]
    texts = [T.StructField(key, T.StringType()) for key in (*parts, consent) if key]
    return T.StructField(name, T.ArrayType(T.StructType([*texts, T.StructField("isPreferred", T.BooleanType())])))


DETAILS_SCHEMA = T.StructType([T.StructField("vanId", T.LongType()), *map(_section, SECTIONS)])


def _entries(name: str) -> Column:
    """A section's list in one layout for all sections; NULL if the document has no such list."""
    parts, consent = SECTIONS[name]

    def entry(e: Column) -> Column:
        value = e[parts[0]] if len(parts) == 1 else F.concat_ws(
            ", ", F.filter(F.array(*[e[p] for p in parts]), lambda part: part != ""))
        return F.struct(value.alias("value"), e["isPreferred"].alias("preferred"),
                        (e[consent] if consent else F.lit(None).cast("string")).alias("consent"))

    return F.transform(F.col("doc")[name], entry)


def contact_details(responses: DataFrame) -> DataFrame:
    """Every contact's emails, phones and addresses as last returned by the CRM.

    Each section comes from the latest response that holds a list for it, whatever its path: a
    later response without the section doesn't erase it, one with an empty list does.  Ties go to
    the greatest path, then payload.  Columns: ``vanid, section, position`` (from 1), ``value,
    preferred, consent, fetched_at``.

    Responses landed twice are combined before the shuffle, which also numbers the different
    payloads of one path and time; after parsing, only the short lists move on.
    """
    versions = (responses.where((F.col("status") == 200) & F.col("payload").isNotNull())
                .groupBy("path", "fetched_at").agg(F.sort_array(F.collect_set("payload")).alias("payloads"))
                .select("path", "fetched_at", F.posexplode("payloads").alias("version", "payload")))
    sections = F.array(*[F.struct(F.lit(s).alias("section"), _entries(s).alias("entries")) for s in SECTIONS])
    lists = (with_document(versions, DETAILS_SCHEMA).where(F.col("doc")["vanId"].isNotNull())
             .select(F.col("doc")["vanId"].alias("vanid"), "fetched_at", "path", "version", F.inline(sections))
             .where(F.col("entries").isNotNull()))
    newest = F.max_by("entries", F.struct("fetched_at", "path", "version")).alias("entries")
    return (lists.groupBy("vanid", "section").agg(newest, F.max("fetched_at").alias("fetched_at"))
            .select("vanid", "section", "fetched_at", F.posexplode("entries").alias("index", "entry"))
            .select("vanid", "section", (F.col("index") + 1).alias("position"), "entry.*", "fetched_at"))


def identifying_values(external_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """What may tell that two records are one person: ``kind, value, vanid``, without repeats.

    Kinds are the types of external ids, ``emails`` (trimmed, lower case) and ``phones`` (digits
    only); details come from each path's latest response.
    """
    ids = external_identifiers(external_ids).select(F.concat(F.lit("id "), "id_type").alias("kind"),
                                                    F.col("external_id").alias("value"), "vanid")
    latest, doc = newest_documents(responses, DETAILS_SCHEMA), F.col("doc")
    emails = F.transform(doc["emails"], lambda e: F.struct(
        F.lit("emails").alias("kind"), F.lower(strip(e["email"])).alias("value")))
    phones = F.transform(doc["phones"], lambda e: F.struct(
        F.lit("phones").alias("kind"), F.regexp_replace(e["phoneNumber"], "[^0-9]", "").alias("value")))
    none = F.array().cast("array<struct<kind:string,value:string>>")
    details = latest.select(
        F.inline(F.concat(F.coalesce(emails, none), F.coalesce(phones, none))), doc["vanId"].alias("vanid"))
    return ids.union(details).where("value <> ''").distinct()


def shared_value_links(values: DataFrame, most_holders: int) -> DataFrame:
    """Edges (a, b) that connect the contacts sharing a value which at most ``most_holders`` have.

    ``values`` has ``kind, value, vanid``.  A value gives a star around its smallest holder, not all
    pairs.  Only ``most_holders + 1`` holders of a value leave a map task: enough to see that an
    office phone has too many.
    """
    ranked = values.distinct().selectExpr(
        "kind", "value", "vanid", "row_number() OVER (PARTITION BY kind, value ORDER BY vanid) AS holder")
    holders = (ranked.where(F.col("holder") <= most_holders + 1)
               .groupBy("kind", "value").agg(F.sort_array(F.collect_list("vanid")).alias("vanids"))
               .where(F.size("vanids").between(2, most_holders)))
    return holders.select(F.col("vanids")[0].alias("a"), F.explode(F.slice("vanids", 2, most_holders)).alias("b"))
