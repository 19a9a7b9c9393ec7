"""Byte-level BPE: splits texts by a scanned automaton, merges pieces, and decodes ids.

Texts are split as the pattern of common byte-level vocabularies does: English contractions,
runs of letters, of numbers or of other signs, each with a space before it, and white space.
No pattern is matched. Each code point becomes a symbol, and the automaton's steps are
functions of its state. Functions compose, so lanes of a long array are scanned side by
side for every start state, joined in order, and then replayed to mark where pieces begin.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volsmith.llm.tables import by_size, whole_text

LETTER, NUMBER, SIGN, JOINED, LONE, BLANKS, SHORT, LONG, END = range(9)
#: States: nothing open, a run of letters, numbers, signs or blanks, a space that the next
#: run joins, and a contraction that still takes one or two letters.
CLOSED, LETTERS, NUMBERS, SIGNS, GAP, SPACE, ONE_MORE, TWO_MORE = range(8)
#: White space apart from the space itself.
OTHER_BLANKS = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SEPARATOR = sys.maxunicode + 1
_tables: dict[str, np.ndarray] = {}
_coders: dict[int, PairMerger] = {}


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """For state x symbol: the next state, and whether a piece begins at the symbol."""
    opened = {LETTER: LETTERS, NUMBER: NUMBERS, SIGN: SIGNS, JOINED: SPACE, LONE: CLOSED, BLANKS: GAP, SHORT: ONE_MORE, LONG: TWO_MORE, END: CLOSED}
    after = np.array([[opened[s] for s in range(9)]] * 8, dtype=np.uint8)
    begins = np.ones((8, 9), dtype=bool)
    goes_on = [(LETTERS, LETTER, LETTERS), (SPACE, LETTER, LETTERS), (NUMBERS, NUMBER, NUMBERS), (SPACE, NUMBER, NUMBERS), (GAP, BLANKS, GAP), (ONE_MORE, LETTER, CLOSED), (TWO_MORE, LETTER, ONE_MORE)]
    goes_on += [(state, symbol, SIGNS) for state in (SIGNS, SPACE) for symbol in (SIGN, SHORT, LONG)]
    for state, symbol, then in goes_on:
        after[state, symbol], begins[state, symbol] = then, False
    return after.ravel(), begins.ravel()


AFTER, BEGINS = _automaton()


def _classes() -> np.ndarray:
    """The class of every code point: letter, number, sign, space, other blank or end."""
    if "classes" not in _tables:
        kinds = {"L": LETTER, "N": NUMBER}
        table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(_SEPARATOR)), np.uint8, _SEPARATOR)
        table[32], table[OTHER_BLANKS] = JOINED, LONE
        _tables["classes"] = np.append(table, np.uint8(END))
    return _tables["classes"]


def _symbols(codes: np.ndarray) -> np.ndarray:
    symbols = _classes()[codes]
    follows = np.append(symbols[1:], np.uint8(END))
    blank = (symbols == JOINED) | (symbols == LONE)
    symbols[blank & (follows > SIGN)] = BLANKS
    for at in np.flatnonzero(codes[:-1] == ord("'")):
        tail = codes[at + 1 : at + 3].tolist()
        if tail[0] in (115, 116, 109, 100):  # s t m d
            symbols[at] = SHORT
        elif tail in ([114, 101], [118, 101], [108, 108]):  # re ve ll
            symbols[at] = LONG
    return symbols


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Positions at which pieces begin. Documents are parted by a code past all characters."""
    width = max(1, int(len(codes) ** 0.5))
    lanes = -(-len(codes) // width)
    symbols = np.full(lanes * width, END, dtype=np.uint8)
    symbols[: len(codes)] = _symbols(codes)
    columns = np.ascontiguousarray(symbols.reshape(lanes, width).T)
    ends = np.repeat(np.arange(8, dtype=np.uint8)[:, None], lanes, axis=1)
    for column in columns:
        ends = AFTER[ends * np.uint8(9) + column]
    state = np.zeros(lanes, dtype=np.uint8)
    for lane in range(1, lanes):
        state[lane] = ends[state[lane - 1], lane - 1]
    begins = np.empty(columns.shape, dtype=bool)
    for at, column in enumerate(columns):
        step = state * np.uint8(9) + column
        begins[at], state = BEGINS[step], AFTER[step]
    return np.flatnonzero(begins.T.ravel()[: len(codes)])


class PairMerger:
    """Merges the bytes of pieces by rank, many pieces at a time, and remembers pieces."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = 400_000) -> None:
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.size = len(self.tokens)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a * self.size + b] = rank
        order = sorted(pairs)
        self.pairs = np.array([*order, 1 << 62], dtype=np.int64)
        self.merged = np.array([*(pairs[p] for p in order), self.size], dtype=np.int64)
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each non-empty piece, as little-endian unsigned 32-bit integers.

        Each round merges the pair of lowest rank in every piece, at all its places.
        """
        found: list[bytes] = [b""] * len(pieces)
        ids = self.single[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        sizes, owner = np.array([len(p) for p in pieces]), np.arange(len(pieces))
        while len(ids):
            starts = np.cumsum(sizes) - sizes
            keys = ids * self.size + np.append(ids[1:], 0)
            at = np.searchsorted(self.pairs, keys)
            rank = np.where(self.pairs[at] == keys, self.merged[at], self.size)
            rank[starts + sizes - 1] = self.size
            best = np.minimum.reduceat(rank, starts)
            done = best == self.size
            if done.any():
                raw = ids.astype("<u4").tobytes()
                for piece, a, n in zip(owner[done].tolist(), starts[done].tolist(), sizes[done].tolist(), strict=True):
                    found[piece] = raw[a * 4 : (a + n) * 4]
                keep = np.repeat(~done, sizes)
                ids, rank, sizes, owner, best = ids[keep], rank[keep], sizes[~done], owner[~done], best[~done]
                if not len(ids):
                    break
                starts = np.cumsum(sizes) - sizes
            lowest = rank == np.repeat(best, sizes)
            places = np.flatnonzero(lowest)
            run = np.cumsum(np.append(True, np.diff(places) > 1)) - 1
            first = places[np.flatnonzero(np.append(True, np.diff(places) > 1))]
            places = places[(places - first[run]) % 2 == 0]  # in a run such as "aaa", every second
            ids[places] = rank[places]
            keep = np.ones(len(ids), dtype=bool)
            keep[places + 1] = False
            sizes = np.add.reduceat(keep, starts, dtype=np.int64)
            ids = ids[keep]
        return found

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for group in by_size(texts):
            joined = "\n".join([*group, ""])
            codes = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4").copy()
            ends = np.cumsum([len(t) + 1 for t in group])
            codes[ends - 1] = _SEPARATOR
            starts = piece_starts(codes)
            bounds = starts.tolist()
            pieces = [joined[a:b] for a, b in zip(bounds, [*bounds[1:], len(joined)], strict=True)]
            stops = np.searchsorted(starts, ends - 1)
            known = self.known
            new = list({p for p in pieces if p not in known})
            known.update(zip(new, self.merge([p.encode() for p in new]), strict=True))
            start = 0
            for stop in stops.tolist():
                yield b"".join([known[p] for p in pieces[start:stop]])
                start = stop + 1
            if len(known) > self.remembered:
                for piece in new:
                    del known[piece]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join([self.tokens[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])

    def offsets(self, ids: bytes) -> np.ndarray:
        """The byte of the text at which each id starts, and at last the text's length."""
        if not hasattr(self, "lengths"):
            self.lengths = np.array([len(t) for t in self.tokens])
        return np.concatenate([[0], np.cumsum(self.lengths[np.frombuffer(ids, dtype="<u4")])])


def read_ranks(path: str) -> bytes:
    """A rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


def merger(ranks: bytes) -> PairMerger:
    """This process's merger for the content of a rank file."""
    key = hash(ranks)
    if key not in _coders:
        _coders[key] = PairMerger({base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    return _coders[key]


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Every document's ids and the byte offset at which each begins: doc_id, ids, offsets.

    Both are little-endian unsigned 32-bit integers. A null text counts as empty and has no
    ids. Repeated rows are encoded each; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = merger(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = list(coder.encode(part[1].to_pylist()))
                offsets = [coder.offsets(x)[:-1].astype("<u4").tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays([part[0], pa.array(ids, pa.binary()), pa.array(offsets, pa.binary())], names=["doc_id", "ids", "offsets"])

    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids binary, offsets binary")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Replace the column ``ids`` by ``decoded``, the bytes they stand for, beside doc_id and ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = merger(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([part[0], part[1], pa.array([coder.decode(x) for x in part[1].to_pylist()], pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
