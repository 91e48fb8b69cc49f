"""Match statement lines with provider transactions, so that money known from both counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["account_id", "amount"]


def _numbered(rows: DataFrame, date: str, row_id: str, days: DataFrame, start: str) -> DataFrame:
    """``rows`` with their day's counts and ``_position``, counted from the day's column ``start``."""
    within_day = Window.partitionBy(*KEY, date).orderBy(row_id)
    joined = rows.withColumn("_rank", F.row_number().over(within_day) - 1).join(
        days.withColumnRenamed("_day", date), [*KEY, date], "left")
    return joined.withColumn("_position", F.col(start) + F.col("_rank"))


def match_lines(lines: DataFrame, feed: DataFrame, days_late: int = 3) -> DataFrame:
    """Pair lines and transactions of equal account and amount, as many as possible.

    ``lines`` has ``account_id, amount, line_id, line_date``; ``feed`` has
    ``account_id, amount, transaction_id, transaction_date``.  A line may be dated
    up to ``days_late`` days after its transaction.  What finds no partner, or
    lacks an amount or a date, is returned alone.

    Giving each line, day by day, the oldest transaction still in reach leaves
    no possible pair unused, since every line reaches back equally far.  Only the
    numbers of rows a day are needed for that: with transactions numbered by date,
    a day's lines take the next numbers after those taken or out of reach.  So an
    amount that one account moves very often is a short list of days, and rows
    meet their partner by its number.
    """
    counts = (lines.select(*KEY, F.col("line_date").alias("_day"), F.lit(1).alias("_l"), F.lit(0).alias("_t"))
              .unionAll(feed.select(*KEY, F.col("transaction_date").alias("_day"), F.lit(0).alias("_l"), F.lit(1).alias("_t")))
              .dropna(subset=[*KEY, "_day"]).groupBy(*KEY, "_day").agg(F.sum("_l").alias("_l"), F.sum("_t").alias("_t"))
              .withColumn("_number", F.datediff("_day", F.lit("1970-01-01").cast("date"))))
    until = Window.partitionBy(*KEY).orderBy("_number")
    first = Window.unboundedPreceding
    days = counts.select(
        *KEY, "_day", "_l", F.sum("_t").over(until.rangeBetween(first, 0)).alias("_known"),
        F.coalesce(F.sum("_t").over(until.rangeBetween(first, -1)), F.lit(0)).alias("_first"),
        F.coalesce(F.sum("_t").over(until.rangeBetween(first, -days_late - 1)), F.lit(0)).alias("_expired"))
    history = F.array_sort(F.collect_list(F.struct("_day", "_l", "_known", "_first", "_expired")))
    # Each day's lines take the numbers from ``_from`` up to, not including, ``_to``.
    empty = F.array().cast("array<struct<_day:date,_first:bigint,_from:bigint,_to:bigint>>")
    start = F.struct(F.lit(0).cast("bigint").alias("taken"), empty.alias("days"))

    def next_day(state, day):
        begin = F.greatest(state["taken"], day["_expired"])
        end = F.least(day["_known"], begin + day["_l"])
        return F.struct(end.alias("taken"), F.concat(state["days"], F.array(F.struct(
            day["_day"].alias("_day"), day["_first"].alias("_first"), begin.alias("_from"), end.alias("_to")))).alias("days"))

    plan = (days.groupBy(*KEY).agg(history.alias("_history"))
            .select(*KEY, F.inline(F.aggregate("_history", start, next_day, lambda s: s["days"]))))
    taken = _numbered(lines, "line_date", "line_id", plan, "_from").withColumn(
        "_position", F.when(F.col("_position") < F.col("_to"), F.col("_position")))
    offered = _numbered(feed, "transaction_date", "transaction_id", plan, "_first")
    return taken.select(*KEY, "_position", "line_id", "line_date").join(
        offered.select(*KEY, "_position", "transaction_id", "transaction_date"), [*KEY, "_position"], "full").select(
        *KEY, "transaction_id", "transaction_date", "line_id", "line_date")
