"""Bring the many spellings of a merchant together.

Banks write merchants in capitals, with a payment code in front and references
behind, cut accents and spaces, and let typing errors through.  Names are
cleaned first; what follows a name that the providers know is left out; and rare
spellings one letter away from a much more frequent name are read as that name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankfeeds.functions.text import fold_key
from bankfeeds.runtime import cut_lineage

#: Letters with accents and the plain letters read for them.
ACCENTED, PLAIN = "áàâäãåąéèêëęíìîïóòôöõøúùûüçćñńýłśźżæðþ", "aaaaaaaeeeeeiiiioooooouuuuccnnylszzadt"
#: Words that say how a payment was made, before the name.
PAYMENT_CODES = ["pos", "dd", "so", "card", "visa", "debit", "purchase", "payment to", "direct debit", "contactless", "sq", "paypal"]
#: Legal forms, after the name.
LEGAL_FORMS = ["ltd", "limited", "co", "company", "corp", "inc", "llc", "llp", "plc", "gmbh", "ag", "bv", "sarl", "oy", "ab"]
#: Words that precede at least this many known merchants are payment codes too, in whatever language.
CODE_WORDS, CODE_MERCHANTS = 3, 20
#: Most words of a name that providers know.
NAME_WORDS = 6
#: Letters from which a name may hold a typing error, and how many times rarer than the right name it must be.
TYPO_LETTERS, TYPO_RARITY = 8, 10


def merchant_key(text: Column) -> Column:
    """The merchant's name in a text: lower case, no accents, marks, payment code, reference or legal form.

    A text that holds nothing else is only lower-cased.  Null stays null.
    """
    folded = F.translate(fold_key(text), ACCENTED, PLAIN)
    name = F.regexp_replace(folded, r"(^|\s)ref\b.*", "")
    name = F.regexp_replace(F.regexp_replace(name, "['’]", ""), r"[^\p{L}\p{N}&]+", " ")
    name = F.regexp_replace(name, f"^(\\s*({'|'.join(PAYMENT_CODES)})\\s)+", "")
    name = F.regexp_replace(name, r"(^|\s)\S*\p{N}\S*(?=\s|$)", " ")
    name = F.regexp_replace(F.trim(F.regexp_replace(name, r"\s+", " ")), f"( ({'|'.join(LEGAL_FORMS)}))+$", "")
    return F.when(name != "", name).otherwise(folded)


def _without_codes(names: DataFrame) -> DataFrame:
    """``names`` less the leading words that precede many merchants known from providers."""
    words = F.split("name", " ")
    leads = (names.select("name").distinct().withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(CODE_WORDS)))).filter(F.size(words) > F.col("k"))
             .select("name", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("lead"),
                     F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("rest")))
    known = names.filter("named").select(F.col("name").alias("rest")).distinct()
    codes = leads.join(known, "rest").groupBy("lead").count().filter(F.col("count") >= CODE_MERCHANTS).select("lead")
    rests = leads.join(codes, "lead").groupBy("name").agg(F.max_by("rest", F.length("lead")).alias("rest"))
    return names.join(rests, "name", "left").withColumn("name", F.coalesce("rest", "name")).drop("rest")


def _known_names(names: DataFrame) -> DataFrame:
    """For each name, the longest name known from providers with which it starts, or itself."""
    known = names.filter("named").select(F.col("name").alias("known")).distinct()
    words = F.split("name", " ")
    starts = names.select("name").distinct().withColumn("known", F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.size(words), F.lit(NAME_WORDS))), lambda n: F.array_join(F.slice(words, 1, n), " "))))
    longest = starts.join(known, "known").groupBy("name").agg(F.max_by("known", F.length("known")).alias("known"))
    return names.join(longest, "name", "left").withColumn("known", F.coalesce("known", "name"))


def _typing_errors(names: DataFrame) -> DataFrame:
    """``src, dst``: names and the more frequent name that each is a misspelling of.

    Two texts at most one letter apart are equal once some letter is left out of
    one or both, so names meet by equality, in groups as small as such texts are few.
    """
    letters = F.replace("name", F.lit(" "), F.lit(""))
    without = F.transform(F.sequence(F.lit(1), F.length("letters")), lambda i: F.concat(
        F.substr("letters", F.lit(1), i - 1), F.substr("letters", i + 1)))
    cut = (names.withColumn("letters", letters).filter(F.length("letters") >= TYPO_LETTERS)
           .withColumn("cut", F.explode(F.array_distinct(F.concat(F.array("letters"), without)))))
    rare, often = (cut.select("cut", *[F.col(c).alias(f"{side}_{c}") for c in ("name", "letters", "n")]) for side in ("rare", "often"))
    same = (F.col("rare_letters") == F.col("often_letters")) & (
        F.struct("rare_n", "rare_name") < F.struct("often_n", "often_name"))
    error = (F.col("rare_n") * TYPO_RARITY <= F.col("often_n")) & (F.levenshtein("rare_letters", "often_letters") <= 1)
    return rare.join(often, "cut").filter(same | error).groupBy(F.col("rare_name").alias("src")).agg(
        F.max_by("often_name", F.struct("often_n", "often_name")).alias("dst"))


def resolve_merchants(spellings: DataFrame) -> DataFrame:
    """``text, merchant`` for every distinct text.

    ``spellings`` has ``text``, ``n`` (its number of rows) and ``named``: whether
    the text is a merchant's name from a provider and not a free description.
    ``merchant`` is the name that others are misspellings of.  Null and
    blank texts are left out.  Only distinct texts are compared, so a merchant
    with a large share of all rows weighs no more than any other.
    """
    texts = spellings.groupBy("text").agg(F.sum("n").alias("n"), F.max("named").alias("named")).withColumn(
        "name", merchant_key(F.col("text"))).filter("name != ''")
    named = cut_lineage(_known_names(cut_lineage(_without_codes(cut_lineage(texts)))).select("text", "n", F.col("known").alias("name")))
    names = named.groupBy("name").agg(F.sum("n").alias("n"))
    links = cut_lineage(_typing_errors(names))
    # A misspelling may lead to a misspelling of something yet more frequent; each round doubles the steps followed.
    for _ in range(3):
        links = links.join(links.toDF("dst", "next"), "dst", "left").select("src", F.coalesce("next", "dst").alias("dst"))
    return named.join(links.withColumnRenamed("src", "name"), "name", "left").select("text", F.coalesce("dst", "name").alias("merchant"))
