"""Token ids of whole texts by a tokenizers-library vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from volsmith.llm.tables import by_size

#: A space that no word follows directly; such texts are encoded in one go.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
#: Signs and line ends that no token joins with a letter or digit before them.
_SIGNS = ".,;:!?)\n"
#: Characters of text whose words are encoded once, words in a call of the tokenizer, and words joined at once.
GROUP, CALL, JOINED = 16_000_000, 50_000, 1 << 18
_tokenizers: dict[int, tuple] = {}


def _tokenizer(vocabulary: str) -> tuple:
    """This process's tokenizer for a vocabulary, and which of its tokens begin with a space."""
    key = hash(vocabulary)
    if key not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        made = Tokenizer.from_str(vocabulary)
        made.encode_special_tokens = True
        space = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(" ")[0][0]
        spaced = np.zeros(made.get_vocab_size(), bool)
        spaced[[i for token, i in made.get_vocab().items() if token.startswith(space)]] = True
        _tokenizers[key] = made, spaced
    return _tokenizers[key]


def _joined(codes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of coded pieces one after another, and where each piece begins, with the end as the last."""
    lengths, made, ends = np.diff(starts), [ids[:0]], [np.zeros(1, np.int64)]
    for at in range(0, len(codes), JOINED):
        part = codes[at : at + JOINED]
        size = lengths[part]
        stops = np.cumsum(size)
        made.append(ids.take(np.repeat(starts[part] - stops + size, size) + np.arange(stops[-1])))
        ends.append(stops + ends[-1][-1])
    return np.concatenate(made), np.concatenate(ends)


class WordEncoder:
    """Encodes texts word by word, and each different word of a group of texts once.

    Byte-level vocabularies never join a token across a space that starts a word, so the
    ids of a text are the ids of its space-led words in order. Nor do they join letters or
    digits with signs behind them, so words that differ in these are encoded once, too.
    Texts with other spaces take the tokenizer's whole way. Nothing is kept between groups.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer, self.spaced = _tokenizer(vocabulary)

    def _direct(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Joined ids of words that each follow a space, and where each word's begin."""
        stems, signs = {}, {"": 0}
        pairs = np.empty((len(words), 2), np.int64)
        for at, word in enumerate(words):
            stem = word.rstrip(_SIGNS)
            if not stem or not stem[-1].isalnum():
                stem = word
            pairs[at] = stems.setdefault(stem, len(stems)), signs.setdefault(word[len(stem) :], len(signs))
        heads = list(stems)
        texts = [" " + " ".join(heads[at : at + CALL]) for at in range(0, len(heads), CALL)]
        ids = np.concatenate([np.zeros(0, "<u4"), *(self._direct([text])[0] for text in texts)])
        starts = np.flatnonzero(self.spaced[ids])
        ends = self._direct(list(signs))
        pairs[:, 1] += len(heads)
        joined, places = _joined(pairs.ravel(), np.concatenate([ids, *ends]), np.concatenate([starts, len(ids) + np.cumsum([0, *map(len, ends)])]))
        return joined, places[::2]

    def _spaced_texts(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of texts that follow a space and hold single spaces only."""
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded = split.values.dictionary_encode()
        joined, places = _joined(coded.indices.to_numpy(), *self._words(coded.dictionary.to_numpy(zero_copy_only=False).tolist()))
        ends = places[split.offsets.to_numpy()].tolist()
        for start, end in zip(ends, ends[1:]):
            yield joined[start:end].tobytes()

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for group in by_size(texts, GROUP):
            whole = [" " not in t or bool(_LOOSE_SPACE.search(t)) for t in group]
            parts = [(t, "") if w else t.split(" ", 1) for t, w in zip(group, whole, strict=True)]
            heads = (ids.tobytes() for some in by_size([head for head, _ in parts]) for ids in self._direct(some))
            tails = [tail for (_, tail), w in zip(parts, whole, strict=True) if not w]
            words = self._spaced_texts(tails) if tails else iter(())
            for head, alone in zip(heads, whole, strict=True):
                yield head if alone else head + next(words)


def read_vocabulary(folder: str | None, name: str) -> str:
    """The text of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
