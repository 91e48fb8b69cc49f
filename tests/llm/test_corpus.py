"""The corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bankfeeds.llm import (
    block_dedup, byte_bpe, embedding_dedup, exact_dedup, language_id, mixing, ngram_join, suffix_dedup, token_counts,
    toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def made_up() -> list[tuple]:
    """Copies, near copies, a shared passage, a very long text, odd and empty texts, repeated rows, null columns."""
    base, passage = words(1, 120), words(2, 60)
    texts = [" ".join(words(10 + i, 80)) for i in range(12)]
    texts += [" ".join(base)] * 4
    for i in range(5):
        near = list(base)
        near[i * 7] = "changed"
        texts.append(" ".join(near))
    texts += [" ".join([*words(40 + i, 30), *passage, *words(60 + i, 20)]) for i in range(4)]
    texts += [" ".join(words(99, 30_000)), "one two", "One  two", "", "", None, " \t\n", "é" * 500, "a" * 900, "日本 <|endoftext|> x's"]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "x", None) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[13]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    rows = made_up()
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        group = groups[r.text or ""]
        assert (r.keep_id, r.group_size) == (max(group), len(group))
        assert not r.kept or r.doc_id == r.keep_id
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.exact_duplicates(empty).count() == 0


def brute_cover(sequences: list, width: int) -> list[list[bool]]:
    """For every element, whether a run of ``width`` elements that occurs elsewhere covers it."""
    def run(s, i: int):  # digests keep long byte strings affordable
        return hashlib.sha256(s[i:i + width]).digest() if isinstance(s, bytes) else tuple(s[i:i + width])

    runs = Counter(run(s, i) for s in sequences for i in range(len(s) - width + 1))
    out = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - width + 1):
            if runs[run(s, i)] > 1:
                gone[i:i + width] = [True] * width
        out.append(gone)
    return out


def test_repeated_passages(docs, empty):
    rows = made_up()
    split = [(r[1] or "").encode().split() for r in rows]
    want = sorted((r[0], len(w), sum(g), b" ".join(x for x, y in zip(w, g, strict=True) if not y).decode())
                  for r, w, g in zip(rows, split, brute_cover(split, 35), strict=True))
    got = block_dedup.remove_repeated_passages(docs, width=35).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == want
    assert block_dedup.remove_repeated_passages(empty).count() == 0


def test_repeated_bytes(spark, docs, empty):
    long = max((r[1] or "" for r in made_up()), key=len)
    # A short text shares a string with a very long one; another very long text repeats one of its own.
    more = [(800, "before " + long[70_000:73_000] + " after", None, None, None, None),
            (801, long[::-1] + long[-900:-1400:-1], None, None, None, None)]
    rows = [*made_up(), *more]
    data = [(r[1] or "").encode() for r in rows]
    want = sorted((r[0], len(d), sum(g), bytes(x for x, y in zip(d, g, strict=True) if not y))
                  for r, d, g in zip(rows, data, brute_cover(data, 400), strict=True))
    got = suffix_dedup.remove_repeated_bytes(docs.union(spark.createDataFrame(more, SCHEMA)), width=400).collect()
    assert all(r.n_removed > 0 for r in got if r.n_bytes > 100_000)
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == want
    assert suffix_dedup.remove_repeated_bytes(empty).count() == 0


def test_ngram_join(docs, empty):
    rows = made_up()
    sets = []
    for r in rows:
        w = (r[1] or "").encode().lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set())
    label = [r[0] for r in rows]
    for _ in rows:  # smallest id over links, until nothing changes
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = min(label[i], label[j])
    got = ngram_join.near_duplicates(docs, n=4, percent=85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(
        (r[0], len(s), c) for r, s, c in zip(rows, sets, label, strict=True))
    assert ngram_join.near_duplicates(empty).count() == 0
    # One row of each component stays, repeated rows too count once; texts without words all stay.
    left = ngram_join.drop_near_duplicates(docs, n=4, percent=85)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(label))


def test_sketches_never_hide_a_link():
    rng = np.random.default_rng(8)
    for size in (1, 40, 500, 513, 3000):
        grams = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
        for common in range(0, size + 1, max(1, size // 9)):
            a, b = grams[:size], grams[size - common:2 * size - common]
            if 100 * common >= 80 * (2 * size - common):
                assert ngram_join._may_link(ngram_join._sketch(a), ngram_join._sketch(b), 2 * size, 80)
    a, b = rng.integers(0, 2**63, (2, 5000), dtype=np.uint64)
    assert not ngram_join._may_link(ngram_join._sketch(a), ngram_join._sketch(b), 10_000, 80)


def test_long_sets_that_share_a_late_ngram_are_no_candidates():
    # Three made-up sets in one order of n-grams: the first two just link, the third shares one n-gram late in its prefix.
    rng = np.random.default_rng(9)
    grams = rng.permutation(np.arange(1, 20_001, dtype=np.uint64) * np.uint64(2**49))
    first = np.sort(grams[:4000])
    second = np.sort(np.concatenate((first[300:], grams[4000:4300])))
    third = np.sort(np.concatenate((first[590:591], grams[5000:8999])))
    third = np.concatenate((third[third < first[590]][:400], third[third >= first[590]]))
    sets = [first, second, third]
    assert 100 * len(np.intersect1d(first, second)) >= 85 * len(np.union1d(first, second))
    lists = [(int(gram) >> 1, place, i, len(grams), ngram_join._fold(ngram_join._sketch(grams), 64).tobytes())
             for i, grams in enumerate(sets) for place, gram in enumerate(grams[:len(grams) * 15 // 100 + 1])]
    group = pd.DataFrame(lists, columns=["gram", "place", "id", "size", "sketch"]).assign(left=0, right=0, block=0)
    group["label"] = group["id"]
    assert len(group[group["gram"] == int(first[590]) >> 1]["id"].unique()) > 1
    for nearest in (False, True):
        pairs = ngram_join._list_pairs(group, 85, nearest)
        assert set(zip(pairs["a"], pairs["b"], strict=True)) == {(1, 0)}


def test_mix_sources(docs, empty):
    rows = mixing.mix_sources(docs, mixing.by_rank((5, 2, 1))).collect()
    again = mixing.mix_sources(docs, mixing.by_rank((5, 2, 1))).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        assert r["size"] == len((r.text or "").encode().split())
        by_source[r.source].append(r)
    total = sum(r["size"] for r in rows)
    assert sum(g[0].target for g in by_source.values()) == pytest.approx(total)
    for group in by_source.values():
        taken = sum(r["size"] * r.copies for r in group)
        assert group[0].source_size == sum(r["size"] for r in group)
        assert group[0].target <= 3 * group[0].source_size + 1e-6
        assert abs(taken - group[0].target) <= max(r["size"] for r in group)
    assert mixing.take_mix(docs, mixing.by_rank((5, 2, 1))).columns == docs.columns
    assert mixing.mix_sources(empty, mixing.by_rank((1,))).count() == 0


def test_byte_level_bpe(docs, empty):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, path)
    got = byte_bpe.decode_documents(encoded, path).collect()
    texts = {r[0]: r[1] or "" for r in made_up()}
    assert len(got) == len(made_up())
    for r in got:
        ids = known.encode_ordinary(texts[r.doc_id])
        assert bytes(r.tokens) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert r.text == texts[r.doc_id]
    at_once = byte_bpe.encode_and_decode(docs, path)
    assert sorted(at_once.collect()) == sorted(got)
    pieces = list(byte_bpe.Decoder(ranks).decode_stream(known.encode_ordinary("日本é")))
    assert "".join(pieces) == "日本é"
    assert byte_bpe.encode_documents(empty, path).count() == 0


def test_workers_let_go_of_tokenizers_for_other_work():
    content = b"".join(base64.b64encode(bytes([b])) + b" %d\n" % b for b in range(256))
    assert byte_bpe.decoder(content) is byte_bpe.decoder(content)
    assert len(list(ngram_join.gram_sets(pa.array(["one two three"]), 2))) == 1
    assert byte_bpe.decoder.cache_info().currsize == 0


def test_new_words_need_no_states_once_there_are_many(monkeypatch):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in known.encode_ordinary(text))

    monkeypatch.setattr(byte_bpe, "STATES", 60)
    own = byte_bpe.Encoder(ranks)
    first, later = (" ".join(words(seed, 500)) for seed in (7, 8))
    assert own.encode(first) == ids(first)
    with monkeypatch.context() as full:
        full.setattr(byte_bpe.Transducer, "_step", None)
        later += " " + "ab" * 3_000 + " ñéñó日本"
        assert own.encode(later) == ids(later)
    monkeypatch.setattr(byte_bpe, "UNKNOWN_PIECES", 20)  # starts anew again and again
    again = " ".join(words(9, 500))
    assert own.encode(again) == ids(again)


def test_last_stage_returns_decoded_text(spark, docs):
    got = corpus_pipeline.tokenized(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted((r[0], r[1] or "") for r in made_up())
    assert all(r.n_tokens == len(r.tokens) // 4 for r in got)


def test_prefix_token_counts(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    count = lambda text: len(known.encode(text, add_special_tokens=False).ids)
    texts = {r[0]: r[1] or "" for r in made_up()}
    for r in token_counts.count_tokens(docs, path, budget=50).collect():
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), count(text))
        assert count(text[:r.fitting_chars]) <= 50
    with open(path, encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    for text in ("we're  here\n\n now!", "x <|endoftext|>!", "   ", "日本 isn't"):
        assert counter.prefix_counts(text).tolist() == [count(text[:n]) for n in range(len(text) + 1)]
    assert token_counts.count_tokens(empty, path).count() == 0


def test_longest_prefix_within_token_budget():
    """Parts without spaces, at the start and further on, are cut where the budget ends."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    lines = "\n".join(words(3, 30))
    for text in (lines + " and more", "first words " + lines + " last", "日本語の文章です。" * 6 + " x " + "ab\t" * 20,
                 "a  b    c \n  d\n\n     e we'll  they're ==== --- ' ''x", "x !<|endoftext|> y" * 3, " " * 40 + "x"):
        counts = [len(known.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == counts
        for budget in range(counts[-1] + 2):
            assert counter.fitting(text, budget) == (counts[-1], max(n for n, c in enumerate(counts) if c <= budget))


def test_language_by_held_out_rows(spark, empty):
    """Two made-up languages with different letters."""
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30)), lang)
            for i in range(200) for lang, letters in [(("aa", "abcde"), ("bb", "uvwxyz"))[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34 !", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs.filter("doc_id >= 50"))
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:50])
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language_id.fit(empty) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_toxicity_by_held_out_rows(spark, empty):
    """Made-up texts; one invented word makes a text toxic."""
    rows = [(i, " ".join([*words(1000 + i, 40), *(["grumblefoot"] if i % 5 == 0 else [])])) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 7 == 0), int(i % 5 == 0)) for i in range(300)] + [(301, None, 1)],
                                   "doc_id long, poor int, toxic int")
    chain = toxicity.fit_chain(docs, labels, ["poor", "toxic"])
    got = {r.doc_id: r.toxic for r in toxicity.score(docs, chain, ["poor", "toxic"]).collect()}
    assert all((got[i] >= 0.3) == (i % 5 == 0) for i in range(300, 400))
    assert got[900] == got[901] == 0
    assert toxicity.drop_toxic(docs, chain, ["poor", "toxic"]).columns == docs.columns
    assert toxicity.fit_chain(empty, labels, ["toxic"]) == []


@pytest.mark.parametrize("known", [15, 60])
def test_toxic_copies_among_labelled_rows(spark, known):
    """Made-up texts; a third of the labelled ones are copies of one text labelled toxic."""
    rows = [(i, " ".join(words(7 if i % 3 == 0 else 1000 + i, 40))) for i in range(known + 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(known)], "doc_id long, toxic int")
    chain = toxicity.fit_chain(docs, labels, ["toxic"])
    left = toxicity.drop_toxic(docs, chain, ["toxic"]).collect()
    assert sorted(r.doc_id for r in left) == [i for i, _ in rows if i % 3]


def test_embedding_duplicates(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in centres[i % 6]], i % 2) for i in range(150)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 1),
             (205, [None] + [1.0] * 15, 1)]
    schema = "vec_id long, embedding array<double>, label int"
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, schema)).collect()}
    good = [r for r in rows if r[0] <= 200]
    norm = {r[0]: sum(x * x for x in r[1]) ** 0.5 for r in good}
    links = {r[0]: {s[0] for s in good if s[0] != r[0] and s[2] == r[2] and
                    sum(x * y for x, y in zip(r[1], s[1], strict=True)) / norm[r[0]] / norm[s[0]] >= 0.98} for r in good}
    label = {r[0]: r[0] for r in rows}
    for _ in rows:
        for i, near in links.items():
            label[i] = min([label[i], *(label[j] for j in near)])
    assert len(got) == len(rows) and any(links.values())
    for r in rows:
        assert (got[r[0]].n_links, got[r[0]].component_id) == (len(links.get(r[0], ())), label[r[0]])
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_digest_of_distinct_texts(docs):
    digests = exact_dedup.exact_duplicates(docs.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256)), columns=["doc_id", "digest"])
    want = {r[0]: hashlib.sha256((r[1] or "").encode()).hexdigest() for r in made_up()}
    assert {r.doc_id: r.digest for r in digests.collect()} == want
