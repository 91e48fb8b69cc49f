"""Insights into the accounts an app user linked: bills, unusual spending, transfers, net worth.

The jobs read ``linked_accounts`` and ``account_transactions`` (spending is
positive there).  Except for net worth, these questions have no single right
answer; each job documents its rule.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankfeeds.functions.text import fold_key
from bankfeeds.runtime import cut_lineage, load_table

# Recognised payment cycles: (name, shortest gap, longest gap) in days.
PERIODS = [("weekly", 6, 8), ("biweekly", 13, 16), ("monthly", 27, 33),
           ("quarterly", 85, 95), ("yearly", 355, 375)]


def current_transactions(fetched: DataFrame) -> DataFrame:
    """Each transaction once, as its latest fetch returned it.

    Pending transactions that a posted one names in ``pending_transaction_id``
    are left out, so fetching history again never counts a payment twice.
    """
    rest = [c for c in fetched.columns if c != "transaction_id"]
    latest = (fetched.groupBy("transaction_id").agg(F.max_by(F.struct(*rest), "fetched_at").alias("_row"))
              .select("transaction_id", "_row.*"))
    posted = (fetched.filter(F.col("pending_transaction_id").isNotNull() & ~F.col("pending"))
              .select(F.col("pending_transaction_id").alias("transaction_id")).distinct())
    return latest.join(posted, "transaction_id", "left_anti")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_transactions(load_table(spark, tables_dir, "account_transactions"))


def spend_rows(tx: DataFrame) -> DataFrame:
    """Dated spending with a ``merchant`` key that ignores case and padding."""
    return (tx.filter((F.col("amount") > 0) & F.col("date").isNotNull())
            .withColumn("merchant", fold_key(F.coalesce("merchant_name", "name")))
            .filter(F.col("merchant") != "").withColumnRenamed("amount", "spend"))


def recurring_payments(spark: SparkSession, tables_dir: str, min_payments: int = 3,
                       amount_tolerance: float = 0.2) -> DataFrame:
    """Recurring payment series of every account (see ``find_recurring``)."""
    return find_recurring(spend_rows(_current(spark, tables_dir)), min_payments, amount_tolerance)


def find_recurring(rows: DataFrame, min_payments: int = 3,
                   amount_tolerance: float = 0.2) -> DataFrame:
    """Payments to one merchant from one account at a steady cycle.

    Per (account, merchant) the payments are ordered by date and the day gaps
    between consecutive payments measured.  A series is recurring when it has
    at least ``min_payments`` payments, its median gap falls in one of
    ``PERIODS``, at least three quarters of its gaps lie in that period's
    range, and every amount is within ``amount_tolerance`` of the median
    amount.  One row per recurring series, with the next expected date.
    """
    series = ["account_id", "merchant"]
    w = Window.partitionBy(*series).orderBy("date", "transaction_id")
    gaps = rows.withColumn("gap", F.datediff("date", F.lag("date").over(w)))
    stats = gaps.groupBy(*series).agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.percentile_approx("gap", 0.5).alias("median_gap"),
        F.percentile_approx("spend", 0.5).alias("typical_amount"),
        F.min("spend").alias("_lo"), F.max("spend").alias("_hi"),
        *[F.count_if(F.col("gap").between(lo, hi)).alias(f"_{name}") for name, lo, hi in PERIODS])
    period, steady = F.lit(None).cast("string"), F.lit(0)
    for name, lo, hi in PERIODS:
        hit = F.col("median_gap").between(lo, hi)
        period = F.when(hit, F.lit(name)).otherwise(period)
        steady = F.when(hit, F.col(f"_{name}")).otherwise(steady)
    tol = F.lit(amount_tolerance)
    steady_amount = ((F.col("_lo") >= F.col("typical_amount") * (1 - tol))
                     & (F.col("_hi") <= F.col("typical_amount") * (1 + tol)))
    return (stats.withColumn("period", period)
            .filter((F.col("n") >= min_payments) & F.col("period").isNotNull()
                    & (steady >= 0.75 * (F.col("n") - 1)) & steady_amount)
            .select(*series, "period", "n", "median_gap",
                    F.col("typical_amount").cast("decimal(28,6)").alias("typical_amount"),
                    "first_date", "last_date",
                    F.date_add("last_date", F.col("median_gap").cast("int")).alias("next_expected")))


def spend_anomaly_scores(spark: SparkSession, tables_dir: str, min_history: int = 5,
                         threshold: float = 3.5) -> DataFrame:
    """Unusual spending of every account (see ``score_spending``)."""
    return score_spending(spend_rows(_current(spark, tables_dir)), min_history, threshold)


def score_spending(rows: DataFrame, min_history: int = 5, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of every spending row against its account's history.

    score = |spend - median| / (1.4826 * MAD), with the account's median
    spend and median absolute deviation; accounts with fewer than
    ``min_history`` spending rows, or no spread, get a null score.  The rows
    are read by two aggregations and two joins, so they are materialised once;
    the per-account medians are sketches merged map-side, so a very active
    account is never gathered in one task.
    """
    rows = cut_lineage(rows.select("account_id", "transaction_id", "date", "merchant", "spend"))
    med = rows.groupBy("account_id").agg(F.percentile_approx("spend", 0.5).alias("median_spend"),
                                         F.count(F.lit(1)).alias("history"))
    dev = rows.join(med, "account_id").withColumn("_dev", F.abs(F.col("spend") - F.col("median_spend")))
    mad = dev.groupBy("account_id").agg(F.percentile_approx("_dev", 0.5).alias("mad"))
    scored = dev.join(mad, "account_id")
    score = F.when((F.col("history") >= min_history) & (F.col("mad") > 0),
                   (F.col("_dev") / (F.col("mad") * F.lit(1.4826))).cast("double"))
    return scored.select("account_id", "transaction_id", "date", "merchant", "spend", "median_spend", "mad",
                         score.alias("score"),
                         F.coalesce(score > threshold, F.lit(False)).alias("anomalous"))


def transfer_pair_matching(spark: SparkSession, tables_dir: str, max_days: int = 3) -> DataFrame:
    """Transfers between one user's linked accounts (see ``match_transfers``)."""
    return match_transfers(_current(spark, tables_dir), load_table(spark, tables_dir, "linked_accounts"), max_days)


def _match_days(days: list[dict], max_days: int) -> Iterator[tuple]:
    """Pair one user's equal amounts, as many as possible and never within one account.

    ``days`` has, per account and date, how many such amounts went out and came
    in.  Nearest days pair first; pairs are then changed only where that makes
    room for one more.  Yields ranges: the numbers from which on ``n`` outgoing
    and ``n`` incoming rows of two accounts' days belong together.
    """
    sent = {i: d["n_out"] for i, d in enumerate(days) if d["n_out"]}
    received = {i: d["n_in"] for i, d in enumerate(days) if d["n_in"]}
    by_day: dict[int, list[int]] = {}
    for i in received:
        by_day.setdefault(days[i]["day"], []).append(i)
    distances = sorted(range(-max_days, max_days + 1), key=lambda x: (abs(x), -x))
    near = {a: [b for distance in distances for b in by_day.get(days[a]["day"] + distance, ())
                if days[a]["account_id"] != days[b]["account_id"]] for a in sent}
    pairs: dict[int, dict[int, int]] = {b: {} for b in received}

    def pair(a: int, b: int, n: int) -> None:
        pairs[b][a] = pairs[b].get(a, 0) + n

    for distance in distances:
        for a in sent:
            for b in near[a]:
                if days[b]["day"] - days[a]["day"] == distance and (n := min(sent[a], received[b])):
                    pair(a, b, n)
                    sent[a] -= n
                    received[b] -= n
    for start in sent:
        while sent[start]:
            # From what is left over, by way of pairs that could be changed, to a day with room.
            came_from, queue, end = {}, deque([start]), None
            seen = {start}
            while queue and end is None:
                a = queue.popleft()
                for b in near[a]:
                    if b not in came_from:
                        came_from[b] = a
                        if received[b]:
                            end = b
                            break
                        more = [other for other, n in pairs[b].items() if n and other not in seen]
                        seen.update(more)
                        queue.extend(more)
                        came_from.update({("sent", other): b for other in more})
            if end is None:
                break
            received[end] -= 1
            sent[start] -= 1
            b = end
            while True:
                a = came_from[b]
                pair(a, b, 1)
                if a == start:
                    break
                b = came_from["sent", a]
                pair(a, b, -1)
    next_out, next_in = Counter(), Counter()
    for b, partners in pairs.items():
        for a, n in partners.items():
            if n:
                yield (days[a]["account_id"], days[a]["day"], next_out[a] + 1, days[b]["account_id"], days[b]["day"], next_in[b] + 1, n)
                next_out[a] += n
                next_in[b] += n


def match_transfers(tx: DataFrame, accounts: DataFrame, max_days: int = 3) -> DataFrame:
    """Money that left one account of a user and reached another.

    Both sides have the same amount and currency and lie at most ``max_days``
    apart; every row is in one pair at most, and nearer days pair first.  Only
    counts per user, amount, account and day are matched, so equal transfers
    are never expanded into all pairs; rows join by their number within a day.
    """
    day = F.unix_date("date")
    rows = (tx.filter(F.col("date").isNotNull() & (F.col("amount") != 0))
            .select("account_id", "transaction_id", "date", F.abs("amount").alias("size"), (F.col("amount") > 0).alias("out")))
    owned = accounts.filter(F.col("currency").isNotNull()).select("account_id", "user_id", "currency")
    counts = (rows.groupBy("account_id", "size", day.alias("day"))
              .agg(F.count_if("out").alias("n_out"), F.count_if(~F.col("out")).alias("n_in")).join(owned, "account_id"))
    both = (counts.groupBy("user_id", "currency", "size")
            .agg(F.sort_array(F.collect_list(F.struct("day", "account_id", "n_out", "n_in"))).alias("days"),
                 F.sum("n_out").alias("_out"), F.sum("n_in").alias("_in"))
            .filter((F.col("_out") > 0) & (F.col("_in") > 0)).select("user_id", "currency", "size", "days"))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["user_id", "currency", "size", "out_account", "out_day", "out_first", "in_account", "in_day", "in_first", "n"]
        for batch in batches:
            found = [(user, currency, size, *pair) for user, currency, size, days in batch.itertuples(index=False)
                     for pair in _match_days(list(days), max_days)]
            yield pd.DataFrame(found, columns=names)

    ranges = both.mapInPandas(match, f"user_id {accounts.schema['user_id'].dataType.simpleString()}, currency string, "
                              f"size {rows.schema['size'].dataType.simpleString()}, out_account long, out_day int, out_first long, "
                              "in_account long, in_day int, in_first long, n long")
    pairs = (ranges.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
             .withColumn("out_no", F.col("out_first") + F.col("_k")).withColumn("in_no", F.col("in_first") + F.col("_k")))
    within = Window.partitionBy("account_id", "size", "date", "out").orderBy("transaction_id")
    numbered = rows.withColumn("_no", F.row_number().over(within))

    def side(name: str, out: bool) -> DataFrame:
        return numbered.filter(F.col("out") == out).select(
            F.col("account_id").alias(f"{name}_account"), "size", day.alias(f"{name}_day"), F.col("_no").cast("long").alias(f"{name}_no"),
            F.col("transaction_id").alias(f"{name}_transaction_id"), F.col("date").alias(f"{name}_date"))

    for name, out in (("out", True), ("in", False)):
        pairs = pairs.join(side(name, out), [f"{name}_account", "size", f"{name}_day", f"{name}_no"])
    return pairs.select("user_id", "out_account", "out_transaction_id", "in_account", "in_transaction_id",
                        F.col("size").alias("amount"), "currency", "out_date", "in_date",
                        F.abs(F.col("in_day") - F.col("out_day")).alias("days_apart"))


def net_worth_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net worth of every user per currency at each month's end (see ``monthly_net_worth``)."""
    return monthly_net_worth(_current(spark, tables_dir), load_table(spark, tables_dir, "linked_accounts"))


def monthly_net_worth(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Worth at month ends, worked back from each account's latest balance.

    An account counts from the month of its first posted transaction, or of its
    balance if it has none.  Credit and loan balances are owed, so negative.
    Spending after a day was still in the account on that day.  Each month only
    stores how it differs from the one before; a running sum over a user's
    months gives the worth, so accounts are never expanded into months.
    """
    money = "decimal(38,6)"
    owed = F.coalesce(F.col("type").isin("credit", "loan"), F.lit(False))
    known = (accounts.filter(F.col("balance").isNotNull() & F.col("balance_date").isNotNull() & F.col("currency").isNotNull())
             .select("account_id", "user_id", "currency", "balance_date",
                     F.when(owed, -F.col("balance")).otherwise(F.col("balance")).alias("balance")))
    daily = (tx.filter(~F.col("pending") & F.col("date").isNotNull() & F.col("amount").isNotNull())
             .groupBy("account_id", "date").agg(F.sum("amount").alias("spent")))
    months = (known.join(daily, "account_id").filter(F.col("date") <= F.col("balance_date"))
              .groupBy("account_id", "user_id", "currency", F.trunc("date", "month").alias("month"))
              .agg(F.sum("spent").cast(money).alias("spent")))
    whole = months.groupBy("account_id").agg(F.min("month").alias("first"), F.sum("spent").cast(money).alias("total"))
    opening = known.join(whole, "account_id", "left").select(
        "user_id", "currency", F.coalesce("first", F.trunc("balance_date", "month")).alias("month"),
        (F.col("balance") + F.coalesce("total", F.lit(0))).cast(money).alias("change"), F.lit(1).alias("opened"))
    changes = (opening.unionByName(months.select("user_id", "currency", "month", (-F.col("spent")).cast(money).alias("change"),
                                                 F.lit(0).alias("opened")))
               .groupBy("user_id", "currency", "month").agg(F.sum("change").cast(money).alias("change"), F.sum("opened").alias("opened")))
    last = known.groupBy("user_id", "currency").agg(F.trunc(F.max("balance_date"), "month").alias("last"))
    calendar = (changes.groupBy("user_id", "currency").agg(F.min("month").alias("first")).join(last, ["user_id", "currency"])
                .select("user_id", "currency", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")))
    so_far = Window.partitionBy("user_id", "currency").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(changes, ["user_id", "currency", "month"], "left")
            .select("user_id", "currency", "month", F.sum("opened").over(so_far).alias("accounts"),
                    F.sum("change").over(so_far).cast(money).alias("net_worth")))
