"""The raw hit log: fixed-schema read, JSON body parse and field cleaning.

Every step here is row-local and JVM-side; the only shuffle is the one that
collapses redelivered rows, and the ingest job folds that into the dedup
shuffle instead (see ``operators.folds``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.config import REFERRER_MAX, SESSION_ID_MAX, Site, DEFAULT_SITE
from viewtally.plans.store import job_conf
from viewtally.sources.tables import read_table

#: Lets a JSON object name a member twice; the last one counts. Spark reads this setting while it analyses a plan.
REPEATED_MEMBERS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def read_hit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rows of the hit log, redelivered copies included."""
    return read_table(spark, source_dir, "hits")


def _string_member(doc: Column, name: str) -> Column:
    """A top-level member of a parsed JSON object when it is a string, else NULL."""
    member = F.variant_get(doc, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.variant_get(doc, f"$.{name}", "string"))


def parse_body(hits: DataFrame) -> DataFrame:
    """Add body_bytes, body_json, body_referrer and body_session_id. Of repeated members the last one counts."""
    with job_conf(hits.sparkSession, **REPEATED_MEMBERS):
        return _with_body_members(hits)


def _with_body_members(hits: DataFrame) -> DataFrame:
    # The parser stops after the first value. Only a body without further text can stand in a list and in an object.
    alone = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull() \
        & F.try_parse_json(F.concat(F.lit('{"a":'), "body", F.lit("}"))).isNotNull()
    doc = F.when(alone, F.try_parse_json(F.col("body")))
    return (
        hits.withColumn("_doc", doc)
        .withColumn("body_bytes", F.coalesce(F.octet_length("body"), F.lit(0)).cast("int"))
        .withColumn("body_json", F.coalesce(F.schema_of_variant("_doc").startswith("OBJECT"), F.lit(False)))
        .withColumn("body_referrer", F.when(F.col("body_json"), _string_member(F.col("_doc"), "referrer")))
        .withColumn("body_session_id", F.when(F.col("body_json"), _string_member(F.col("_doc"), "session_id")))
        .drop("_doc")
    )


def read_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct hit_id with the JSON body parsed into its members."""
    hits = read_hit_log(spark, source_dir).dropDuplicates(["hit_id"])
    return parse_body(hits).select(
        "hit_id", "ts", "post_id", "client_id", "body_bytes", "body_json",
        "body_referrer", "body_session_id")


def clean_referrer(body_ref: Column, header_ref: Column, header_fallback: bool = True) -> Column:
    """Body referrer, else the header one, else ''; cut to 2048 characters."""
    chosen = F.when(F.coalesce(body_ref, F.lit("")) != "", body_ref)
    if header_fallback:
        chosen = chosen.when(F.coalesce(header_ref, F.lit("")) != "", header_ref)
    return F.substring(chosen.otherwise(F.lit("")), 1, REFERRER_MAX)


def clean_session_id(raw: Column) -> Column:
    """ASCII letters and digits only, at most 64 of them; '' when none."""
    return F.coalesce(F.substring(F.regexp_replace(raw, "[^A-Za-z0-9]", ""), 1, SESSION_ID_MAX), F.lit(""))


def with_clean_fields(parsed: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    return parsed.withColumn(
        "referrer", clean_referrer(F.col("body_referrer"), F.col("header_referrer"), site.header_fallback)
    ).withColumn("session_id", clean_session_id(F.col("body_session_id")))


def clean_hits(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Referrer and session id of every distinct hit as the tracker stores them."""
    hits = parse_body(read_hit_log(spark, source_dir).dropDuplicates(["hit_id"]))
    return with_clean_fields(hits, site).select("hit_id", "referrer", "session_id")
