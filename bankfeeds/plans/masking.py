"""A test copy of the owners' identity data: stand-ins for people, the same links between accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankfeeds.functions.accounts import person_name, phone_number
from bankfeeds.functions.text import normalize_email, normalize_phone
from bankfeeds.operators.ordering import exclusive_prefix_sum
from bankfeeds.plans.exports import flat_plaid_identity
from bankfeeds.plans.feeds import envelopes, institutions
from bankfeeds.runtime import cut_lineage

ROW = ["run_id", "institution_id", "account_id"]
# Letters and digits of a digest that set stand-in addresses apart.
ADDRESS_DIGITS = 32


def masked_email(email: Column, seed: int) -> Column:
    """An address for a normalised one; the digest in it keeps different people apart."""
    name = F.replace(F.lower(person_name(email, seed)), F.lit(" "), F.lit("."))
    digest = F.substring(F.sha2(F.concat(F.lit(f"{int(seed)}:"), email), 256), 1, ADDRESS_DIGITS)
    return F.when(email != "", F.concat(name, F.lit("."), digest, F.lit("@example.com")))


def mask_identities(identities: DataFrame, seed: int = 42) -> DataFrame:
    """Replace every element of ``names``, ``emails`` and ``phones`` by a stand-in.

    Arrays keep their length and order, and nulls stay.  Contacts that are equal
    once normalised get the same stand-in in all rows, different ones never do, up
    to 70 million phone numbers; contacts without any content become null.  For
    that, all distinct phone numbers are put in an order that depends on the seed,
    and the place of each gives its stand-in.  A number that very many accounts
    list is counted once before the tables meet.
    """
    keyed = cut_lineage(identities.select(*ROW, "names", "emails", F.transform("phones", normalize_phone).alias("phones")))
    listed = keyed.select(*ROW, F.explode("phones").alias("phone")).filter("phone != ''").distinct()
    ordered = listed.select("phone").distinct().select("phone", F.xxhash64(F.lit(int(seed)), "phone").alias("_mixed"), F.lit(1).alias("_one"))
    numbers = exclusive_prefix_sum(ordered, ["_mixed", "phone"], "_one", "_place").select("phone", phone_number(F.col("_place"), seed).alias("stand_in"))
    found = listed.join(numbers, "phone").groupBy(*ROW).agg(F.map_from_entries(F.collect_list(F.struct("phone", "stand_in"))).alias("_phones"))
    found = found.toDF(*[f"_{c}" for c in ROW], "_phones")
    return keyed.join(found, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROW], "left").select(
        *ROW, F.transform("names", lambda n: F.when(n.isNotNull(), person_name(n, seed))).alias("names"),
        F.transform("emails", lambda e: masked_email(normalize_email(e), seed)).alias("emails"),
        F.transform("phones", lambda p: F.when(p != "", F.try_element_at("_phones", p))).alias("phones"))


def masked_identities(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Mask the names, emails and phones of every exported identity row."""
    flat, _ = flat_plaid_identity(envelopes(spark, tables_dir), institutions(spark, tables_dir))
    texts = [F.from_json(c, "array<string>").alias(c) for c in ("names", "emails", "phones")]
    return mask_identities(flat.select(*ROW, *texts), seed)
