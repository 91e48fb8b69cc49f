"""Account documents of provider transactions give every transaction back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bankfeeds.plans.accounts import unified
from bankfeeds.plans.documents import provider_account_documents, provider_documents
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_exploding_restores_transactions(spark, tables):
    rows = unified(spark, data_dir(tables)).filter("account_id is not null")
    docs = provider_account_documents(spark, data_dir(tables)).cache()
    back = docs.select("provider", "source_id", "account_id", F.inline("transactions")).select(rows.columns)
    assert back.count() > 0 and back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()
    assert docs.count() == docs.select("document_id").distinct().count() == rows.select("provider", "source_id", "account_id").distinct().count()


def test_large_accounts_have_several_documents(spark):
    rows = spark.range(25).selectExpr("'p' provider", "'s' source_id", "if(id < 23, 'a', null) account_id", "cast(id as string) transaction_id", "'r' run_id",
                                      "date_add(date'2024-01-01', cast(id as int)) date", "id amount", "'EUR' currency", "'x' description", "false pending")
    docs = provider_documents(rows, size=10).orderBy("part").collect()
    assert [(d.part, [t.amount for t in d.transactions]) for d in docs] == [(1, [*range(10)]), (2, [*range(10, 20)]), (3, [20, 21, 22])]
