"""Saved API responses: parsing, routing, source selection and flattening.

Each response is an envelope row (run, source, kind, page offset, error code,
raw JSON body, fetch time).  Bodies are parsed with the declared schema of
their kind; a body that is not a complete JSON object of that shape is
corrupt.  Envelopes may be delivered twice; copies are exact, so they are
removed after the bodies are reduced to narrow rows, which keeps the wide JSON
text out of the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankfeeds.runtime import written
from bankfeeds.schemas import BODY_SCHEMAS, ENVELOPE_KEY

def product_of(kind: Column) -> Column:
    """The product of a kind: the text after its first underscore."""
    return F.regexp_extract(kind, r"^[^_]*_(.*)$", 1)


def enabled_products(institutions: DataFrame) -> DataFrame:
    """(source_id, product) pairs that may be fetched; accounts always."""
    enabled = institutions.filter(F.col("enabled"))
    listed = enabled.select("source_id", F.explode("products").alias("product"))
    always = enabled.select("source_id", F.lit("accounts").alias("product"))
    return listed.unionByName(always).filter(F.col("product").isNotNull()).distinct()


def select_sources(envelopes: DataFrame, institutions: DataFrame) -> DataFrame:
    """Keep envelopes of enabled institutions and enabled products.

    The institution list is small and fixed; the planner broadcasts it from
    its measured size (``spark.sql.autoBroadcastJoinThreshold``), and adaptive
    execution re-checks that size at run time, so no hint is forced.
    """
    allowed = enabled_products(institutions)
    keyed = envelopes.withColumn("_product", product_of(F.col("kind")))
    return (keyed.join(allowed.withColumnRenamed("product", "_product"),
                       ["source_id", "_product"], "left_semi")
            .drop("_product"))


def _parsed(kind: str) -> Column:
    return F.from_json(F.col("body"), BODY_SCHEMAS[kind][1])


def is_object(body: Column) -> Column:
    """Whether a text is one complete JSON object, with nothing before or after it.

    Fields are not looked at: an unreadable value inside costs that value, not
    the body.  Null for a null body.
    """
    parts = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")
    found = (F.size(parts) == 1) & F.ltrim(F.element_at(parts, 1)).startswith("{")
    return F.when(body.isNotNull(), F.coalesce(found, F.lit(False)))


def _record_count(parsed: Column, field: str) -> Column:
    arr = parsed[field]
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("bigint")


def with_route(envelopes: DataFrame) -> DataFrame:
    """Add ``corrupt``, ``route`` and the record counts to every envelope.

    ``route`` is ``unsupported`` for auth the product does not support,
    ``error`` for an error code, a null body or a corrupt body, else ``ok``.
    ``n_records`` is the record array's length for ``ok`` rows (0 when the
    array is missing); ``n_parsed`` is the same for every body that parses.
    The body is parsed once, with the schema of the row's kind.
    """
    kinds = list(BODY_SCHEMAS)
    parsed = envelopes.select(
        "*", *[F.when(F.col("kind") == k, _parsed(k)).alias(f"_p{i}") for i, k in enumerate(kinds)])
    count_parts = []
    for i, k in enumerate(kinds):
        p = F.col(f"_p{i}")
        is_kind = F.col("kind") == k
        count_parts.append(F.when(is_kind & is_object(F.col("body")),
                                  _record_count(p, BODY_SCHEMAS[k][0])))
    known = F.coalesce(F.col("kind").isin(kinds), F.lit(False))
    corrupt = known & F.coalesce(~is_object(F.col("body")), F.lit(False))
    route = (F.when((F.col("kind") == "plaid_auth")
                    & (F.col("error_code") == "PRODUCT_NOT_SUPPORTED"), "unsupported")
             .when(F.col("error_code").isNotNull() | F.col("body").isNull() | F.col("corrupt")
                   | ~known, "error")
             .otherwise("ok"))
    return (parsed
            .withColumn("corrupt", corrupt)
            .withColumn("n_parsed", F.coalesce(*count_parts))
            .withColumn("route", route)
            .withColumn("n_records", F.when(F.col("route") == "ok", F.col("n_parsed")))
            .drop(*[f"_p{i}" for i in range(len(kinds))]))


def quarantine_reason() -> Column:
    """Why an envelope that is not ``ok`` cannot be used."""
    return (F.when(F.col("route") == "unsupported", "unsupported")
            .when(F.col("corrupt"), "corrupt")
            .when(F.col("body").isNull(), "no_body")
            .otherwise(F.col("error_code")))


def dedupe_envelopes(df: DataFrame) -> DataFrame:
    """One row per request key; copies of a request are exact."""
    return df.dropDuplicates(ENVELOPE_KEY)


def usable_records(envelopes: DataFrame, kind: str, *, institutions: DataFrame | None = None,
                   dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Records of the usable envelopes of one kind, and the rejected envelopes.

    Usable means no error code, a body, and a body that parses.  When
    ``institutions`` is given, envelopes of disabled sources or products are
    dropped first.  Records come one per row as ``rec`` with their 0-based
    ``pos``; copies of an envelope count once (pass ``dedupe=False`` when the
    envelopes are already unique, as in a stream that drops copies first).
    """
    field = BODY_SCHEMAS[kind][0]
    env = envelopes.filter(F.col("kind") == kind)
    if institutions is not None:
        env = select_sources(env, institutions)
    parsed = env.withColumn("_p", _parsed(kind))
    good = F.col("error_code").isNull() & is_object(F.col("body"))
    corrupt = ~is_object(F.col("body"))
    rejected = parsed.filter(corrupt).drop("_p")
    records = (parsed.filter(good)
               .select("run_id", "source_id", "kind", "page_offset", "fetched_at",
                       F.posexplode(F.col("_p")[field]).alias("pos", "rec"))
               .withColumn("pos", F.col("pos").cast("bigint")))
    if dedupe:
        records = records.dropDuplicates([*ENVELOPE_KEY, "pos"])
    return records, rejected


def usable_pages(envelopes: DataFrame, kind: str) -> DataFrame:
    """Per request of one kind (copies once): route and record count."""
    routed = with_route(envelopes.filter(F.col("kind") == kind))
    return dedupe_envelopes(routed.select(*ENVELOPE_KEY, "fetched_at", "route", "n_records"))


@dataclass
class ParsedKind:
    """One parse of every envelope of a kind, in three views.

    ``records``: one row per record of usable envelopes (``pos``, ``rec``),
    copies once.  ``pages``: one row per request with ``route`` and
    ``n_records``.  ``rejected``: corrupt envelopes with their bodies.
    """

    records: DataFrame
    pages: DataFrame
    rejected: DataFrame


def parse_kind(envelopes: DataFrame, kind: str, *, institutions: DataFrame | None = None
               ) -> ParsedKind:
    """Parse the bodies of one kind once and materialise a narrow table.

    Each envelope becomes its records (or one empty row when it has none),
    carrying the page's route and record count; only corrupt envelopes keep
    their raw body.  The table is written to the shared folder, so the
    three views read it instead of parsing the JSON again, and a lost
    executor does not send the job back to the raw bodies.  Copies are found
    among the envelopes, so that records needn't be shuffled to drop them.
    """
    field = BODY_SCHEMAS[kind][0]
    env = envelopes.filter(F.col("kind") == kind)
    if institutions is not None:
        env = select_sources(env, institutions)
    parsed = env.withColumn("_p", _parsed(kind))
    corrupt = F.coalesce(~is_object(F.col("body")), F.lit(False))
    staged = parsed.select(*ENVELOPE_KEY, "fetched_at", "error_code", "_p", F.monotonically_increasing_id().alias("_copy"),
                           corrupt.alias("corrupt"), F.col("body").isNull().alias("no_body"),
                           F.when(corrupt, F.col("body")).alias("corrupt_body"))
    route = (F.when((F.col("kind") == "plaid_auth")
                    & (F.col("error_code") == "PRODUCT_NOT_SUPPORTED"), "unsupported")
             .when(F.col("error_code").isNotNull() | F.col("no_body") | F.col("corrupt"), "error")
             .otherwise("ok"))
    ok = route == "ok"
    narrow = staged.select(
        *ENVELOPE_KEY, "_copy", "fetched_at", "error_code", "corrupt", "corrupt_body",
        route.alias("route"),
        F.when(ok, _record_count(F.col("_p"), field)).alias("n_records"),
        F.posexplode_outer(F.when(ok, F.col("_p")[field])).alias("pos", "rec"))
    table = written(narrow.withColumn("pos", F.col("pos").cast("bigint")), "responses")
    delivered = table.filter("pos is null or pos = 0")
    copies = Window.partitionBy(*ENVELOPE_KEY).orderBy("_copy")
    repeated = written(delivered.filter("pos = 0").select(*ENVELOPE_KEY, "_copy").withColumn("_n", F.row_number().over(copies))
                       .filter("_n > 1").select("_copy"), "repeated_responses")
    records = (table.filter(F.col("pos").isNotNull()).join(repeated, "_copy", "left_anti")
               .select("run_id", "source_id", "kind", "page_offset", "fetched_at", "pos", "rec"))
    pages = dedupe_envelopes(delivered.select(*ENVELOPE_KEY, "fetched_at", "route", "n_records"))
    rejected = dedupe_envelopes(table.filter("corrupt").select(
        *ENVELOPE_KEY, "error_code", F.col("corrupt_body").alias("body"), "fetched_at"))
    return ParsedKind(records, pages, rejected)
