"""Exact token counts for every prefix of a text.

For each prefix of a piece of text, the token in which its encoding ends leads
back to a shorter prefix whose count is known, so one pass gives the counts of
all prefixes.  They answer where to cut a text for a token budget, and how many
tokens a cut text has, without encoding it again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankfeeds.llm.byte_bpe import BEFORE_WORD, SPLIT_PATTERN, Cache, Merges, rare_collection


#: Bytes up to which the counts of a piece's prefixes are remembered for other pieces.
SHORT = 64
WHITE = regex.compile(r"\s+")


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Token counts of text prefixes under a byte-level BPE given as a tokenizer file (JSON)."""

    def __init__(self, content: str):
        spec, letters = json.loads(content), byte_letters()
        in_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = [t["content"] for t in spec["added_tokens"]]
        vocab = {in_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        ranks = {(in_bytes(a), in_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.merges = Merges(vocab, lambda a, b: ranks.get((a, b)))
        #: Most characters of a token.
        self.longest = max(self.merges.longest, *map(len, self.special), 1)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.totals = Cache(lambda piece: 1 if piece in self.special else self.ending(piece.encode())[1])
        self.endings = Cache(self._ending)
        self.words = Cache(lambda word: self.total(" " + word))

    def piece_counts(self, piece: bytes) -> list[int]:
        """Tokens of ``piece[:n]`` for every n from 0 on."""
        lasts: list[bytes] = []
        counts = [0]
        for end in range(1, len(piece) + 1):
            # Only as many bytes as a token may have; what lies before them is known by its last token.
            reach = max(0, end - self.merges.longest)
            token = self.merges.last_token(piece[reach:end], lasts[reach:], lasts[reach - 1] if reach else None)
            lasts.append(token)
            counts.append(counts[end - len(token)] + 1)
        return counts

    def ending(self, piece: bytes) -> tuple[bytes, int]:
        """The last token of ``piece`` and its number of tokens."""
        if len(piece) > SHORT:
            return b"", self.piece_counts(piece)[-1]
        return self.endings[piece]

    def _ending(self, piece: bytes) -> tuple[bytes, int]:
        # As piece_counts, but only for the prefixes that the result rests on; words share them.
        merges = self.merges
        if piece in merges.ids and merges.formed[piece]:
            return piece, 1
        for start in range(1, len(piece)):
            token = piece[start:]
            if token in merges.ids:
                last, count = self.endings[piece[:start]]
                if merges.fits[last, token] and merges.formed[token]:
                    return token, count + 1
        raise ValueError(f"no token ends {piece!r}")

    def pieces(self, text: str) -> list[str]:
        """The pieces encoded on their own; a special token's string is one."""
        if self.specials is None or not any(s in text for s in self.special):
            return self.split(text)
        out: list[str] = []
        for part in self.specials.split(text):
            out += [part] if part in self.special else self.split(part)
        return out

    def total(self, text: str) -> int:
        return sum(map(self.totals.__getitem__, self.pieces(text)))

    def running(self, text: str) -> tuple[list[str], np.ndarray]:
        """Parts of a text, cut before words, and the tokens before each part, the total last.

        The text up to such a cut, encoded on its own, has just these tokens.
        """
        if any(s in text for s in self.special):
            parts = [text]
            counts = [self.total(text)]
        else:
            parts = BEFORE_WORD.split(text)
            counts = [self.total(parts[0]), *map(self.words.__getitem__, parts[1:])]
        return parts, np.cumsum([0, *counts])

    def count(self, text: str) -> int:
        return int(self.running(text)[1][-1])

    def fitting(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of ``text``, and the characters of its longest prefix within ``budget``."""
        parts, before = self.running(text)
        if before[-1] <= budget:
            return int(before[-1]), len(text)
        # The budget ends in this part, or with the space after it, which may join white space before it.
        kept = int(np.searchsorted(before, budget, "right")) - 1
        start = sum(map(len, parts[:kept])) + max(0, kept - 1)
        end = start + len(parts[kept]) + (kept > 0) + 1
        first = start
        while first and WHITE.match(text[first - 1]):
            first -= 1
        left = budget - int(before[kept]) + self.total(text[first:start])
        counts = self.prefix_counts(text[first:min(end, first + left * self.longest)])
        return int(before[-1]), first + int(np.flatnonzero(counts <= left)[-1])

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of ``text[:n]``, encoded on its own, for every n from 0 on."""
        counts, at, before = np.zeros(len(text) + 1, dtype=np.int64), 0, 0
        pieces = self.pieces(text)
        for k, piece in enumerate(pieces):
            counts[at + 1:at + len(piece) + 1] = before + self._within(text, pieces, k, at)[1:]
            at += len(piece)
            before += self.totals[piece]
        for run in WHITE.finditer(text):  # at the end of a text, white space is one piece
            counts[run.start():run.end() + 1] = counts[run.start()] + self._by_character(run.group())
        return counts

    def _by_character(self, piece: str) -> np.ndarray:
        ends = np.cumsum([0, *(len(c.encode()) for c in piece)])
        return np.array(self.piece_counts(piece.encode()))[ends]

    def _within(self, text: str, pieces: list[str], k: int, at: int) -> np.ndarray:
        """Counts within piece k, which starts at ``at``, less those before it."""
        piece = pieces[k]
        if piece not in self.special and not (piece[0] == "'" and piece[-1].isalpha()):
            return self._by_character(piece)
        # Contractions and special tokens split differently when cut: look at the
        # pieces around the cut anew, from the last piece that no cut here can change.
        first, start = k, at
        while first and (pieces[first][0].isspace() or pieces[first] in self.special):
            first -= 1
            start -= len(pieces[first])
        base = sum(map(self.totals.__getitem__, pieces[first:k]))
        return np.array([sum(map(self.totals.__getitem__, self.pieces(text[start:at + n]))) - base
                         for n in range(len(piece) + 1)])


@lru_cache(maxsize=2)
def counter(content: str) -> PrefixCounter:
    """One counter for each tokenizer file and worker process."""
    rare_collection()
    return PrefixCounter(content)


def count_tokens(docs: DataFrame, tokenizer_path: str, budget: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, fitting_chars`` for every row.

    ``fitting_chars`` is the length of the longest prefix that has at most
    ``budget`` tokens when encoded on its own; it may end within a word.  Null and empty texts have 0 of everything.
    Strings of the tokenizer's special tokens within a text count as one token.
    Repeated rows are counted each, other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(content.value)
        for batch in batches:
            found = [own.fitting(text.as_py() or "", budget) for text in batch.column(1)]
            totals, cuts = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(totals, pa.int64()), pa.array(cuts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "fitting_chars"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, fitting_chars long")
