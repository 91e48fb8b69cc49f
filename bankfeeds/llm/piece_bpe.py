"""SentencePiece BPE in vectorised merge rounds, and decoding of its ids.

The symbols of all distinct words of a slice of texts lie in one flat array.
Every round finds the best pair of each word, merges its leftmost occurrences in
all words at once and closes the gaps, until no word has a pair left that forms
a piece.  Ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: White space and the word after it.  No piece holds a space after another letter, so words are encoded on their own.
WORD = re.compile(" +[^ ]*")
#: Characters of text whose words are held at a time.
SLICE_CHARS = 1 << 21
#: Rank of a pair that forms no piece.
NO_PIECE = np.int32(2**31 - 1)
UNKNOWN_TEXT = " ⁇ "


def take(values: np.ndarray, starts: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``index`` of a ragged array joined together, and the length of each.

    Row i holds ``values[starts[i]:starts[i + 1]]``.
    """
    lengths = np.diff(starts)[index]
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts[index] - before, lengths) + np.arange(lengths.sum())], lengths


class PieceBpe:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback, given as the file's content."""

    def __init__(self, model: bytes):
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(known.vocab_size())
        pieces = [known.id_to_piece(i) for i in ids]
        plain = {pieces[i]: i for i in ids
                 if not (known.is_byte(i) or known.is_control(i) or known.is_unknown(i) or known.is_unused(i))}
        if known.normalize("a  Ａ ") != f"{SPACE}a{SPACE * 2}Ａ{SPACE}":
            raise ValueError("the model must keep texts as they are, but for a space before the first word")
        if any(SPACE in piece.lstrip(SPACE) for piece in plain):
            raise ValueError("no piece of the model may reach into the next word")
        self.n_ids = len(pieces)
        self.byte_ids = np.array([known.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if len(set(self.byte_ids.tolist())) < 256:
            raise ValueError("the model must have a piece for every byte")
        # A character without a piece is the symbol n_ids + its code point.
        self.symbols = np.arange(0x110000) + self.n_ids
        for piece, i in plain.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        # Two letters that meet in no piece are never merged, so words fall apart between them.
        self.joints = np.array(sorted({self._key(*map(ord, two)) for piece in plain for two in zip(piece, piece[1:])}))
        scores = np.array([-known.get_score(i) for i in ids])
        ranks = np.unique(scores, return_inverse=True)[1]
        pairs = {}
        for piece, i in plain.items():
            for cut in range(1, len(piece)):
                left, right = (self._symbol(part, plain) for part in (piece[:cut], piece[cut:]))
                if left is not None and right is not None:
                    pairs[self._key(left, right)] = left, right, i
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        left, right, self.made = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64).reshape(-1, 3).T
        self.ranks = ranks[self.made].astype(np.int32)
        self.last_rank = ranks[list(plain.values())].max()
        self.last_pairs = {pairs[k][:2]: pairs[k][2] for k, rank in zip(self.keys.tolist(), self.ranks, strict=True)
                           if rank == self.last_rank}
        # All occurrences of a pair may merge in one round if no pair with the new piece comes before it.
        first = np.full(self.n_ids, NO_PIECE)
        for side in (left, right):
            inside = side < self.n_ids
            np.minimum.at(first, side[inside], self.ranks[inside])
        self.at_once = np.ones(ranks.max() + 1, dtype=bool)
        self.at_once[ranks[first <= ranks]] = False
        self.at_once[np.bincount(ranks[list(plain.values())], minlength=len(self.at_once)) > 1] = False
        self.texts = [b"" if known.is_control(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)]
        self.texts[known.unk_id()] = UNKNOWN_TEXT.encode()
        for byte, i in enumerate(self.byte_ids.tolist()):
            self.texts[i] = bytes([byte])

    def _symbol(self, part: str, plain: dict[str, int]) -> int | None:
        return int(self.symbols[ord(part)]) if len(part) == 1 else plain.get(part)

    def _key(self, left, right):
        return left * (self.n_ids + 0x110000) + right

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols."""
        keys = self._key(left, right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PIECE), self.made[at]

    def merge(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols after all merges, and the word of each; ``words`` holds ascending numbers."""
        done = []
        ranks, made = np.full(len(symbols), NO_PIECE), np.zeros(len(symbols), dtype=np.int64)
        changed = np.arange(len(symbols))
        while len(symbols):
            inner = changed[changed + 1 < len(symbols)]
            inner = inner[words[inner] == words[inner + 1]]
            ranks[changed] = NO_PIECE
            ranks[inner], made[inner] = self._pairs(symbols[inner], symbols[inner + 1])

            starts = np.flatnonzero(np.diff(words, prepend=-1))
            lengths = np.diff(starts, append=len(words))
            best = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            open_ = best < self.last_rank
            if not open_.all():  # what these words have left is no piece, or all of one rank
                done.append(self._scan(symbols[~open_], words[~open_], best[~open_] == self.last_rank))
                symbols, words, ranks, made, best = (a[open_] for a in (symbols, words, ranks, made, best))
            hits = np.flatnonzero(ranks == best)
            if not len(hits):
                break
            # Pairs that overlap form a run, of which every other one merges.
            begins = np.diff(hits, prepend=-2) > 1
            number = np.arange(len(hits))
            in_run = number - np.maximum.accumulate(np.where(begins, number, 0))
            leftmost = np.diff(words[hits], prepend=-1) > 0
            hits = hits[leftmost | (self.at_once[ranks[hits]] & (in_run % 2 == 0))]
            symbols[hits] = made[hits]
            kept = np.ones(len(symbols), dtype=bool)
            kept[hits + 1] = False
            symbols, words, ranks, made = (a[kept] for a in (symbols, words, ranks, made))
            hits -= np.arange(len(hits))
            changed = np.concatenate([hits, np.maximum(hits - 1, 0)])
        if not done:
            return symbols, words
        symbols, words = (np.concatenate(parts) for parts in zip(*done, strict=True))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def _scan(self, symbols: np.ndarray, words: np.ndarray, pairs_left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs of the last rank: always the leftmost, thus in one pass."""
        at = np.flatnonzero(pairs_left)
        if not len(at):
            return symbols, words
        merged, kept = symbols.copy(), np.ones(len(symbols), dtype=bool)
        word, open_ = None, []  # symbols of the current word, with the place where each begins
        for i, symbol, own in zip(at.tolist(), symbols[at].tolist(), words[at].tolist(), strict=True):
            if own != word:
                word, open_ = own, []
            while open_ and (open_[-1][0], symbol) in self.last_pairs:
                before, begin = open_.pop()
                symbol = merged[begin] = self.last_pairs[before, symbol]
                kept[i], i = False, begin
            open_.append((symbol, i))
        return merged[kept], words[kept]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, as a ragged array; white space before a word belongs to it."""
        letters = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), dtype=np.uint32)
        of_word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        joined = np.isin(self._key(letters[:-1].astype(np.int64), letters[1:].astype(np.int64)), self.joints)
        parts = np.cumsum(np.append(True, ~joined | (np.diff(of_word) > 0))[:len(letters)]) - 1
        first = np.flatnonzero(np.diff(parts, prepend=-1))
        symbols, parts = self.merge(self.symbols[letters], parts)
        of_word = of_word[first][parts]
        # What is left of characters without a piece becomes the bytes of their UTF-8 form.
        distinct, index = np.unique(symbols, return_inverse=True)
        ids = [[s] if s < self.n_ids else self.byte_ids[list(chr(s - self.n_ids).encode())] for s in distinct.tolist()]
        starts = np.cumsum([0, *map(len, ids)])
        flat, lengths = take(np.concatenate([*ids, []]).astype(np.int32), starts, index)
        per_word = np.bincount(of_word, weights=lengths, minlength=len(words)).astype(np.int64)
        return flat, np.concatenate([[0], np.cumsum(per_word)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined together, and the number of each text's ids."""
        words = [WORD.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        coded = pa.array([w for text in words for w in text], pa.large_string()).dictionary_encode()
        ids, lengths = take(*self.encode_words(coded.dictionary.to_pylist()), coded.indices.to_numpy())
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]
        return ids, np.diff(ends, prepend=0)

    def encode_text(self, text: str) -> np.ndarray:
        """Ids of one text of any length, which is encoded in parts that end before a space."""
        text = text.replace(SPACE, " ")
        parts, start = [], 0
        while start < len(text):
            end = start + SLICE_CHARS
            while end < len(text) and not (text[end] == " " and text[end - 1] != " "):
                end += 1
            # The space before a text is added, the one before a later part is its own.
            parts.append(self.encode([text[start + (start > 0):end]])[0] if text[start + (start > 0):end]
                         else self.encode_words([" "])[0])
            start = end
        return np.concatenate([np.empty(0, np.int32), *parts])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character become U+FFFD each."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "each-byte")
        return text.removeprefix(" ")


def slices(texts: list[str]) -> Iterator[list[str]]:
    """Texts in groups of about SLICE_CHARS characters."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > SLICE_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceBpe:
    """One codec for each model and worker process."""
    codecs.register_error("each-byte", lambda error: ("�", error.start + 1))
    return PieceBpe(model)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row: the text's ids as an array of integers, without begin or end.

    Null and empty texts have no ids.  Repeated rows are encoded each, other
    columns are ignored, an empty table gives an empty one.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for batch in batches:
            row = 0
            for texts in slices([t or "" for t in batch.column(1).to_pylist()]):
                if len(texts) == 1:
                    ids = own.encode_text(texts[0])
                    counts = [len(ids)]
                else:
                    ids, counts = own.encode(texts)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))],
                    ["doc_id", "ids"])
                row += len(texts)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids, text`` for the result of ``encode_documents``."""
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for batch in batches:
            texts = [own.decode(ids.values.to_numpy()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")
