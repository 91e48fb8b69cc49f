"""Byte-level BPE as a lazily built finite-state transducer, and streaming decoding.

A sequence of tokens is the BPE encoding of its bytes exactly if each pair of
neighbours is the encoding of its own bytes.  So reading byte by byte, the
encoding of what has been read always ends in the one token that fits the
encoding before it.  A state of the transducer is the token settled last plus
the bytes read since, with the last token for each prefix of them.  Tokens are
settled, and emitted, once every token that could still cover coming bytes
leaves them in place, which takes no more lookahead than the longest token.
States and transitions are created when a text first needs them and then reused.
Once there are many, the end of a piece that leaves them is read without making
more: it needs only the last token of each prefix, not what is settled.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankfeeds.llm.workers import kept

#: Pieces of text that are encoded separately: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries a cache may hold; bounds a worker's memory, never the result.
CACHE_ENTRIES = 250_000
#: States the transducer makes; beyond them, the rest of a piece is encoded without new ones.
STATES = 50_000
#: Pieces encoded so after which the transducer starts anew, as the texts have changed.
UNKNOWN_PIECES = 10 * STATES
#: A space before anything but white space always starts a new piece, so texts can be cut there.
BEFORE_WORD = re.compile(r" (?=\S)")
#: Documents whose results are sent back at once; bounds what a worker holds.
ROWS = 500
#: Tokens decoded at once.
DECODE_TOKENS = 1 << 16


class Cache(dict):
    """A dict that computes missing values and, when full, forgets those not used since it was last half full."""

    def __init__(self, compute: Callable, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.compute, self.entries, self.older = compute, entries, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.entries // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Merges:
    """The vocabulary of a byte-level BPE and the order of its merges.

    ``rank`` gives the priority of joining two neighbouring tokens (smaller
    first), or None if they don't join.
    """

    def __init__(self, ids: dict[bytes, int], rank: Callable[[bytes, bytes], int | None]):
        self.ids, self.rank = ids, rank
        self.longest = max(map(len, ids))
        #: Lengths of the tokens that end in two given bytes, longest first.
        self.lengths: dict[bytes, list[int]] = {}
        for ending, length in sorted({(token[-2:], len(token)) for token in ids if len(token) > 1}, reverse=True):
            self.lengths.setdefault(ending, []).append(length)
        self.fits = Cache(self._fits)
        self.formed = Cache(lambda token: token in ids and self.merge(token) == [token])
        self.halves = Cache(self._halves)

    def merge(self, data: bytes, parts_left: int = 1) -> list[bytes]:
        """Join the best-ranked neighbours, leftmost first, until none join or few parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > parts_left:
            best = min(((r, i) for i in range(len(parts) - 1)
                        if (r := self.rank(parts[i], parts[i + 1])) is not None), default=None)
            if best is None:
                break
            i = best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _halves(self, token: bytes) -> tuple[int, bytes, bytes]:
        """Rank and parts of the merge that completes a token; rank -1 for a single byte."""
        if len(token) == 1:
            return -1, token, token
        left, right = self.merge(token, 2)
        return self.rank(left, right), left, right

    def _fits(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether no merge ever crosses the border between two tokens.

        Goes back in time: with the latest merge of either side undone, the
        parts at the border must not join earlier than that merge.
        """
        left, right = pair
        if self.rank(left, right) is not None:
            return False
        while True:
            made_left, made_right = self.halves[left], self.halves[right]
            if made_left[0] > made_right[0]:
                left, until = made_left[2], made_left[0]
            elif made_right[0] >= 0:
                right, until = made_right[1], made_right[0] + 1  # of equal ranks, the left one joins first
            else:
                return True
            rank = self.rank(left, right)
            if rank is not None and rank < until:
                return False

    def last_token(self, data: bytes, lasts: list[bytes], before: bytes | None) -> bytes:
        """The token in which the encoding of ``data`` ends.

        ``lasts`` has that token for every shorter prefix, from one byte on;
        ``before`` is the token in front of ``data``, if any.
        """
        n, ids = len(data), self.ids
        for length in (*self.lengths.get(data[-2:], ()), 1):
            start = n - length
            token = data[start:] if start >= 0 else None
            if token in ids:
                left = lasts[start - 1] if start else before
                if (left is None or self.fits[left, token]) and self.formed[token]:
                    return token
        raise ValueError(f"no token ends {data!r}")


class Transducer:
    """Encode pieces byte by byte; states are made on demand.

    A state also has the places where a token over coming bytes may start, each
    with its node in a trie of all tokens, so a step looks at these alone.
    """

    def __init__(self, merges: Merges):
        self.merges = merges
        #: Trie: node * 256 + byte to the next node; for each node its token, if any, and whether longer ones follow.
        self.next_node: dict[int, int] = {}
        self.token: list[bytes | None] = [None]
        self.grows = [False]
        for token in merges.ids:
            node = 0
            for byte in token:
                self.grows[node] = True
                edge = node << 8 | byte
                node = self.next_node.setdefault(edge, len(self.token))
                if node == len(self.token):
                    self.token.append(None)
                    self.grows.append(False)
            self.token[node] = token
        self.reset()

    def reset(self) -> None:
        self.states: list[tuple] = []
        self.unknown_pieces = 0
        self.numbers: dict[tuple[bytes | None, bytes], int] = {}
        #: State * 256 + byte to the tokens settled and the next state * 256.
        self.moves: dict[int, tuple[tuple[bytes, ...], int]] = {}
        self._state(None, b"", (), (1,), ())

    def _state(self, before: bytes | None, pending: bytes, lasts: tuple, cuts: tuple, open_starts: tuple) -> int:
        """``cuts`` has, for each prefix of the pending bytes, the bits of its encoding's token borders."""
        number = self.numbers.get((before, pending))
        if number is not None:
            return number << 8
        self.numbers[before, pending] = len(self.states)
        self.states.append((before, pending, lasts, cuts, open_starts))
        return len(self.states) - 1 << 8

    def _step(self, state: int, byte: int) -> tuple[tuple[bytes, ...], int]:
        before, pending, lasts, cuts, open_starts = self.states[state >> 8]
        merges, next_node, n = self.merges, self.next_node, len(pending)
        last, settled, still_open = None, -1, []
        for start, node in (*open_starts, (n, 0)):
            node = next_node.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token[node]
            if token is not None and last is None:
                left = lasts[start - 1] if start else before
                if (left is None or merges.fits[left, token]) and merges.formed[token]:
                    last = token
            if self.grows[node]:
                still_open.append((start, node))
                settled &= cuts[start]
        if last is None:
            raise ValueError(f"no token ends {pending + bytes((byte,))!r}")
        n += 1
        pending += bytes((byte,))
        lasts += (last,)
        cuts += (cuts[n - len(last)] | 1 << n,)
        done = (settled & cuts[n]).bit_length() - 1
        if not done:
            return (), self._state(before, pending, lasts, cuts, tuple(still_open))
        tokens = self._path(lasts, done)
        return tokens, self._state(tokens[-1], pending[done:], lasts[done:], tuple([c >> done for c in cuts[done:]]),
                                   tuple([(start - done, node) for start, node in still_open]))

    @staticmethod
    def _path(lasts: Sequence[bytes], end: int) -> tuple[bytes, ...]:
        """The tokens of the first ``end`` pending bytes."""
        tokens = []
        while end:
            tokens.append(lasts[end - 1])
            end -= len(tokens[-1])
        return tuple(tokens[::-1])

    def _rest(self, state: int, data: bytes) -> tuple[bytes, ...]:
        """The tokens not yet settled when a piece ends with ``data`` after this state."""
        before, _, lasts, _, open_starts = self.states[state >> 8]
        lasts, n = list(lasts), len(lasts)
        follow, tokens, grows = self.next_node.get, self.token, self.grows
        fits, formed = self.merges.fits, self.merges.formed
        for byte in data:
            last, still_open = None, []
            for start, node in (*open_starts, (n, 0)):
                node = follow(node << 8 | byte)
                if node is None:
                    continue
                if last is None:
                    token = tokens[node]
                    if token is not None:
                        left = lasts[start - 1] if start else before
                        if (left is None or fits[left, token]) and formed[token]:
                            last = token
                if grows[node]:
                    still_open.append((start, node))
            if last is None:
                raise ValueError(f"no token ends {data!r}")
            lasts.append(last)
            open_starts = still_open
            n += 1
        return self._path(lasts, n)

    def encode(self, piece: bytes) -> list[bytes]:
        if self.unknown_pieces > UNKNOWN_PIECES:
            self.reset()
        state, out, moves = 0, [], self.moves
        left = iter(piece)
        for byte in left:
            move = moves.get(state | byte)
            if move is None:
                if len(self.states) >= STATES:
                    self.unknown_pieces += 1
                    out += self._rest(state, bytes((byte, *left)))
                    return out
                move = moves[state | byte] = self._step(state, byte)
            tokens, state = move
            if tokens:
                out += tokens
        lasts = self.states[state >> 8][2]
        out += self._path(lasts, len(lasts))
        return out


def rare_collection() -> None:
    """Let Python look for reference cycles rarely: the caches hold millions of objects and no cycles."""
    gc.set_threshold(200_000, 50, 1000)


@contextmanager
def collection_between(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[pa.RecordBatch]]:
    """Look for reference cycles once per batch only, not while the caches grow."""
    def collected() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            gc.collect()

    gc.disable()
    try:
        yield collected()
    finally:
        gc.enable()


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of a few hundred rows."""
    return (batch.slice(first, ROWS) for first in range(0, batch.num_rows, ROWS))


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token ranks from the lines of a rank file: base64 of the token, then its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Encoder:
    """Encode texts to little-endian 32-bit ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.transducer = Transducer(Merges(ranks, lambda a, b: ranks.get(a + b)))
        self.split = regex.compile(pattern).findall
        # What lies between spaces is often new while its pieces, without marks and line breaks, are not.
        self.pieces = Cache(self._piece)
        self.words = Cache(lambda word: self._pieces(" " + word))

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        return self.packed.get(data) or b"".join(map(self.packed.__getitem__, self.transducer.encode(data)))

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        first, *words = BEFORE_WORD.split(text)
        return self._pieces(first) + b"".join(map(self.words.__getitem__, words))


class Decoder:
    """Decode ids to text, whole or as they come."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Text as it becomes known: bytes of an unfinished character wait for the next token.

        Bytes that are no UTF-8 become U+FFFD.
        """
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for token in ids:
            if text := characters.decode(self.tokens[token]):
                yield text
        if text := characters.decode(b"", final=True):
            yield text

    def decode(self, packed: bytes) -> str:
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        ids, out = np.frombuffer(packed, dtype="<u4"), []
        for first in range(0, len(ids), DECODE_TOKENS):
            data = b"".join(map(self.tokens.__getitem__, ids[first:first + DECODE_TOKENS].tolist()))
            out.append(characters.decode(data))
        return "".join(out) + characters.decode(b"", final=True)


@kept
def encoder(content: bytes) -> Encoder:
    """One encoder for each rank file and worker process."""
    rare_collection()
    return Encoder(read_ranks(content))


@kept
def decoder(content: bytes) -> Decoder:
    """One decoder for each rank file and worker process."""
    return Decoder(read_ranks(content))


def _encoded(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    own = encoder(content)
    with collection_between(batches) as batches:
        for batch in batches:
            for part in parts(batch):
                packed = [own.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], ["doc_id", "tokens"])


def _decoded(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    own = decoder(content)
    for batch in batches:
        for part in parts(batch):
            texts = [own.decode(tokens.as_py() or b"") for tokens in part.column(1)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "tokens", "text"])


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, tokens`` for every row: ids as little-endian unsigned 32-bit integers.

    Null and empty texts give no tokens.  Special tokens are not known; their
    strings are ordinary text.  ``ranks_path`` is read once by the caller's
    process and sent to the executors; its size doesn't depend on the data.
    Repeated rows are encoded each, other columns are ignored.
    """
    with open(ranks_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lambda batches: _encoded(batches, content.value), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (``doc_id, tokens``) with the decoded ``text``; null tokens give an empty text."""
    with open(ranks_path, "rb") as file:
        content = encoded.sparkSession.sparkContext.broadcast(file.read())

    rows = encoded.select("doc_id", "tokens")
    return rows.mapInArrow(
        lambda batches: _decoded(batches, content.value), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens binary, text string")


def encode_and_decode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, tokens, text``: what ``decode_documents`` makes of ``encode_documents``.

    Both steps share one Python worker for each task; one after the other, they would take two.
    """
    with open(ranks_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        lambda batches: _decoded(_encoded(batches, content.value), content.value),
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens binary, text string")
