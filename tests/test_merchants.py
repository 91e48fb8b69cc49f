"""Spellings of merchants brought together, on names made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bankfeeds.operators.merchants import merchant_key, resolve_merchants
from bankfeeds.plans.merchants import merchant_resolution, merchant_texts
from tests.conftest import data_dir

MERCHANTS = {
    "green garage": [("Green Garage", 500, True), ("POS GREEN GARAGE", 90, False), ("GREEN GARAGE LTD REF 12345", 3, False),
                     ("Gren Garage", 2, False), ("GREENGARAGE", 1, False), ("Green Garage Card 1234", 4, False),
                     ("DD Green Garage Tamdretor Falvelel Stendúgar Miisdre", 1, False), (" green  garage\t", 1, True)],
    "green garage express": [("Green Garage Express", 80, True), ("POS GREEN GARAGE EXPRESS Xyz", 2, False)],
    "cafe muller": [("Café Müller", 40, True), ("CAFE MULLER", 9, False), ("Cafe Muler", 1, False), ("Café Müller Co", 2, True)],
    "tidy bakery": [("Tidy Bakery", 50, True), ("TIDY BAKERY", 10, False)],
    "tiny bakery": [("Tiny Bakery", 45, True)],
    "red gym": [("Red Gym", 300, True)],
    "red gum": [("Red Gum", 1, True)],
    "123": [("123", 2, False)],
}


def test_spellings_meet_and_merchants_stay_apart(spark):
    rows = [r for group in MERCHANTS.values() for r in group] + [(None, 5, True), ("", 1, False), (" \t", 1, False), ("Green Garage", 3, False)]
    got = resolve_merchants(spark.createDataFrame(rows, "text string, n long, named boolean").repartition(3))
    assert {r.text: r.merchant for r in got.collect()} == {text: name for name, group in MERCHANTS.items() for text, _, _ in group}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert resolve_merchants(got.limit(0).selectExpr("text", "1L as n", "true as named")).count() == 0


def test_payment_codes_of_any_language(spark):
    shops = [f"{a} {b}" for a in ("red", "blue", "old", "new", "big") for b in ("bread", "shoes", "flowers", "tools", "lamps")]
    rows = [(shop, 50, True) for shop in shops] + [(f"Zahlung an {shop}", 3, False) for shop in shops] + [
        ("zahlung an unknown shop", 1, False), ("lamps", 1, False)]
    got = {r.text: r.merchant for r in resolve_merchants(spark.createDataFrame(rows, "text string, n long, named boolean")).collect()}
    assert all(got[shop] == got[f"Zahlung an {shop}"] == shop for shop in shops)
    assert got["zahlung an unknown shop"] == "unknown shop"


def test_every_row_is_counted_under_one_merchant(spark):
    tables = data_dir("sf0.001")
    got = merchant_resolution(spark, tables)
    texts = merchant_texts(spark, tables)
    assert got.agg(F.sum("n")).first()[0] == texts.count()
    assert got.groupBy("feed", "spelling").count().filter("count > 1").count() == 0
    # What a provider writes in capitals with a reference belongs to the name without.
    known = got.filter("feed = 'plaid'").select("merchant", merchant_key(F.col("spelling")).alias("key"))
    assert known.filter("merchant = key").count() > 0.5 * known.count()


@pytest.mark.parametrize("text,name", [("POS Blue Bean", "blue bean"), ("Pos", "pos"), ("O'Neill & Sons Ltd", "oneill & sons"), (None, None)])
def test_names(spark, text, name):
    assert spark.createDataFrame([(text,)], "t string").select(merchant_key(F.col("t"))).first()[0] == name


def test_statement_lines_are_read_once(spark):
    plan = merchant_texts(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "debit_amount" in line for line in plan.splitlines()) == 1
