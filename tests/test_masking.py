"""Masked identities: no original left, and the same accounts share contacts."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bankfeeds.functions.accounts import PHONE_SIDES, phone_number
from bankfeeds.functions.text import normalize_email, normalize_phone
from bankfeeds.plans.exports import plaid_identity_export
from bankfeeds.plans.masking import ROW, masked_identities
from tests.conftest import data_dir

FORMS = {"names": r"[A-Z][a-z]+ [A-Z][a-z]+", "emails": r"[a-z0-9.]+@example\.com", "phones": r"\+3538[3-9][0-9]{7}"}


def normalised(spark, texts, function):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", function(F.col("t")).alias("n")).collect()
    return {r.t: r.n or None for r in rows}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_links_survive(spark, tables):
    folder = data_dir(tables)
    before = {tuple(r[c] for c in ROW): r for r in plaid_identity_export(spark, folder).collect()}
    masked = masked_identities(spark, folder).collect()
    assert len(masked) == len(before) and {tuple(r[c] for c in ROW) for r in masked} == set(before)
    for field, form in FORMS.items():
        pairs = []
        for r in masked:
            old = json.loads(before[tuple(r[c] for c in ROW)][field])
            assert len(old) == len(r[field])
            pairs += zip(old, r[field], strict=True)
        texts = {old for old, _ in pairs if old is not None}
        keys = {t: t for t in texts} if field == "names" else normalised(spark, texts, normalize_email if field == "emails" else normalize_phone)
        stand_ins, owners = defaultdict(set), defaultdict(set)
        for old, new in pairs:
            key = keys.get(old)
            assert (new is None) == (key is None)
            if new is not None:
                assert re.fullmatch(form, new) and new not in texts
                stand_ins[key].add(new)
                owners[new].add(key)
        assert stand_ins and all(len(s) == 1 for s in stand_ins.values())
        assert field == "names" or all(len(o) == 1 for o in owners.values())


def test_no_phone_number_twice(spark):
    wide = PHONE_SIDES[0] * PHONE_SIDES[1]
    # Both ends of the range and a stretch across its end.
    numbers = spark.range(wide - 200_000, wide + 200_000).select(phone_number(F.col("id")).alias("p"))
    assert numbers.distinct().count() == 400_000
    assert numbers.filter(~F.col("p").rlike("^" + FORMS["phones"].replace("\\\\", "\\") + "$")).count() == 0
