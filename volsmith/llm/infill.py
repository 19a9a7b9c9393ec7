"""Fill-in-the-middle examples by displacement: every byte of a batch moves by its own shift.

A text is cut into prefix, middle and suffix between tokens, and the parts change places behind
the marks <P>, <S> and <M>. The cuts of a batch of texts give a difference array: at the start
of each part stands by how much its shift differs from that of the part before. The running sum
is the shift of every byte; one scatter writes all outputs, and one gather restores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volsmith.llm.tables import whole_text

#: Bytes of text handled at once (a longer text stands alone), bytes that move at once, and bytes in a block of counted tokens.
BATCH, WINDOW, BLOCK = 1 << 22, 1 << 20, 1 << 12
FORMS = np.array(["plain", "psm", "spm"])
PLAIN, PSM, SPM = range(3)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of strings, and where each begins, with the end as the last."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    return np.frombuffer(held or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _parts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``BATCH`` bytes of text."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            _, ends = _bytes(batch.column(column).slice(start))
            rows = max(1, int(np.searchsorted(ends, BATCH, "right")) - 1)
            yield batch.slice(start, rows)
            start += rows


class Tokens:
    """Counts and places of tokens, runs of A-Z and a-z or any other character, in joined texts."""

    def __init__(self, data: np.ndarray, ends: np.ndarray) -> None:
        letter = (data | 32) - np.uint8(97) < 26
        self.starts = (data & 0xC0) != 0x80
        inside = letter[1:] & letter[:-1]
        inside[ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))] - 1] = False
        self.starts[1:] &= ~inside
        blocks = [np.count_nonzero(self.starts[at : at + BLOCK]) for at in range(0, len(data), BLOCK)]
        self.before = np.cumsum([0, *blocks])

    def count(self, stop: int) -> int:
        """Tokens that begin before a place."""
        block = stop // BLOCK
        return int(self.before[block]) + int(np.count_nonzero(self.starts[block * BLOCK : stop]))

    def place(self, token: int) -> int:
        """Where a token begins; the end of the data for the one after the last."""
        if token >= self.before[-1]:
            return len(self.starts)
        block = int(np.searchsorted(self.before, token, "right")) - 1
        return block * BLOCK + int(np.flatnonzero(self.starts[block * BLOCK : (block + 1) * BLOCK])[token - self.before[block]])


def _layout(form: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, by how much its prefix, middle and suffix move, and where <P>, <S> and <M> stand."""
    prefix, middle, suffix = lengths.T
    none = np.zeros_like(prefix)
    psm = [none + 3, 9 + suffix, 6 - middle], [none, 3 + prefix, 6 + prefix + suffix]
    spm = [6 + suffix, 9 + suffix, 3 - prefix - middle], [3 + suffix, none, 6 + prefix + suffix]
    moves, marks = (np.where(form == PSM, a, np.where(form == SPM, b, 0)).T for a, b in zip(psm, spm, strict=True))
    return moves, marks


def _places(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For windows of the texts' bytes, the place of each byte in the output."""
    steps, carried = np.diff(shifts, prepend=0), 0
    for low in range(0, size, WINDOW):
        high = min(size, low + WINDOW)
        first, last = np.searchsorted(starts, [low, high])
        moved = np.zeros(high - low, np.int64)
        np.add.at(moved, starts[first:last] - low, steps[first:last])
        moved[0] += carried
        np.cumsum(moved, out=moved)
        carried = moved[-1]
        yield slice(low, high), moved + np.arange(low, high)


def arrange(data: np.ndarray, ends: np.ndarray, form: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Outputs of joined texts. ``cuts`` has each text's start, both cuts and its end."""
    moves, marks = _layout(form, np.diff(cuts, axis=1))
    sizes = np.diff(ends) + 9 * (form != PLAIN)
    out_ends = np.append(0, np.cumsum(sizes))
    out = np.empty(out_ends[-1], np.uint8)
    shifts = moves + (out_ends - ends)[:-1, None]
    for window, places in _places(cuts[:, :3].ravel(), shifts.ravel(), len(data)):
        out[places] = data[window]
    marked = form != PLAIN
    for at, sign in zip((marks + out_ends[:-1, None])[marked].T, "PSM", strict=True):
        out[at], out[at + 1], out[at + 2] = b"<%c>" % ord(sign)
    return out, out_ends


def rebuild(out: np.ndarray, out_ends: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that ``arrange`` made joined outputs from, found by the marks in these alone."""
    marked = np.flatnonzero(form != PLAIN)
    found = np.flatnonzero((out[:-2] == 60) & (out[2:] == 62) & np.isin(out[1:-1], np.frombuffer(b"PSM", np.uint8)))
    text = np.searchsorted(out_ends, found, "right") - 1
    at = found[(form[text] != PLAIN) & (found + 3 <= out_ends[text + 1])].reshape(-1, 3)
    gaps = np.diff(np.column_stack([at, out_ends[marked + 1]]), axis=1) - 3
    sizes = np.diff(out_ends) - 9 * (form != PLAIN)
    lengths = np.column_stack([sizes, 0 * sizes, 0 * sizes])
    first, second, middle = gaps.T
    psm = form[marked] == PSM
    lengths[marked] = np.column_stack([np.where(psm, first, second), middle, np.where(psm, second, first)])
    ends = np.append(0, np.cumsum(sizes))
    moves, _ = _layout(form, lengths)
    starts = ends[:-1, None] + np.cumsum(lengths, axis=1) - lengths
    data = np.empty(ends[-1], np.uint8)
    for window, places in _places(starts.ravel(), (moves + (out_ends - ends)[:-1, None]).ravel(), len(data)):
        data[window] = out[places]
    return data, ends


def draws(key: str) -> list[int]:
    """Four numbers that depend on the key alone."""
    digest = sha256(key.encode()).hexdigest()
    return [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]


def transform(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Fill-in-the-middle examples: doc_id, n (tokens), form, prefix_chars, middle_chars, output.

    Both cuts fall between tokens, at places that depend on ``seed`` and ``doc_id``. Form psm
    is <P>prefix<S>suffix<M>middle, and spm, for ``suffix_first`` percent of the texts cut, is
    <S>suffix<P>prefix<M>middle. Texts that are empty or hold a mark stay plain, and so do
    ``plain`` percent of all others; their lengths of parts are null.

    A null text counts as empty, and a null ``doc_id`` as an empty one. Each row makes one
    example, also where rows repeat; other columns are ignored. A text of any length is cut
    as a whole, at a few times its size in memory.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, 1):
            data, ends = _bytes(batch.column(1))
            tokens = Tokens(data, ends)
            counts, forms, cuts, chars = [], [], [], []
            for key, marked, start, end in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                before = tokens.count(start)
                n = tokens.count(end) - before
                one, two, whole, order = draws(key)
                low, high = sorted((one % (n + 1), two % (n + 1)))
                form = PLAIN if start == end or marked or whole % 100 >= 100 - plain else SPM if order % 100 < suffix_first else PSM
                # Without cuts, the whole text is its prefix.
                a, b = (end if form == PLAIN or k == n else tokens.place(before + k) for k in (low, high))
                counts.append(n)
                forms.append(form)
                cuts.append((start, a, b, end))
                chars.append([None, None] if form == PLAIN else [int(np.count_nonzero((data[i:j] & 0xC0) != 0x80)) for i, j in ((start, a), (a, b))])
            form = np.array(forms)
            out = _strings(*arrange(data, ends, form, np.array(cuts, np.int64)))
            lengths = [pa.array([c[i] for c in chars], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(FORMS[form]), *lengths, out], names=names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    text = whole_text()
    marked = text.contains("<P>") | text.contains("<S>") | text.contains("<M>")
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n long, form string, prefix_chars long, middle_chars long, output string")])
    return docs.select("doc_id", text.alias("text"), key.alias("key"), marked.alias("marked")).mapInArrow(examples, schema)


def restore(examples: DataFrame) -> DataFrame:
    """Add ``restored``, the text rebuilt from ``output`` and ``form`` alone. Nulls count as empty and plain."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, 1):
            form = np.array([codes[f] for f in batch.column(0).to_pylist()])
            found = _strings(*rebuild(*_bytes(batch.column(1)), form))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], found], names=schema.names)

    codes = {name: code for code, name in enumerate(FORMS.tolist())}
    kept = examples.drop("restored")
    schema = T.StructType([*kept.schema, T.StructField("restored", T.StringType())])
    given = [F.coalesce("form", F.lit("plain")).alias("_form"), F.coalesce("output", F.lit("")).alias("_output")]
    return kept.select(*given, "*").mapInArrow(texts, schema)
