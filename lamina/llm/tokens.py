"""Token ids from a public vocabulary file, for use inside tasks."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np

#: These separate words for Python but are ordinary characters for the vocabulary.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"
_MARK = "~"


def vocabulary_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space, word by word.

    Such a vocabulary never joins characters across white space, so a word's
    ids do not depend on its neighbours and are remembered.  The memory holds
    ``limit`` words at most and then starts afresh.
    """

    def __init__(self, path: str, limit: int = 700_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._limit = limit
        self._known: dict[str, bytes] = {}
        self._model = self._tokenizer.model
        self.size = self._tokenizer.get_vocab_size()
        self._mark_id = self._tokenizer.encode(_MARK, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids.  Small ASCII letters need no normalising or
        splitting and go straight to the model; other words are encoded as one text,
        with a mark of a single id between them."""
        joined, alone = [], []
        for word in words:
            if word.isascii() and word.isalpha() and word.islower():
                yield word, array("I", [token.id for token in self._model.tokenize(word)]).tobytes()
            else:
                (alone if _MARK in word or len(self._mark_id) != 1 else joined).append(word)
        yield from zip(alone, self._encode(alone), strict=True)
        for at in range(0, len(joined), 4096):
            part = joined[at:at + 4096]
            ids = np.frombuffer(self._encode([f" {_MARK} ".join(part)])[0], dtype="<u4")
            ends = np.append(np.flatnonzero(ids == self._mark_id[0]), len(ids)) * 4
            starts, ids = np.append(0, ends[:-1] + 4), ids.tobytes()
            yield from zip(part, (ids[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)), strict=True)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        known, parts, unknown = self._known, [], set()
        # A comma or stop after a letter is a token of its own; case does not matter.
        for word in new:
            stem, end = (word[:-1], word[-1]) if word[-1] in ",." and word[-2:-1].isalpha() else (word, "")
            if stem.isascii():
                stem = stem.lower()
            if stem not in known:
                unknown.add(stem)
            if stem is not word:
                parts.append((word, stem, end))
        known.update(self._encode_words([*unknown, *(end for end in ",." if end not in known)]))
        known[""] = b""
        for word, stem, end in parts:
            known[word] = known[stem] + known[end]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        texts = iter(texts)
        while part := list(islice(texts, 512)):
            if len(self._known) > self._limit:
                self._known.clear()
            found = [None if text and any(c in text for c in _NOT_SPACE) else (text or "").split() for text in part]
            new = set().union(*filter(None, found)).difference(self._known)
            if new:
                self._learn(new)
            ids_of = self._known.__getitem__
            for text, words in zip(part, found, strict=True):
                yield self._encode([text])[0] if words is None else b"".join(map(ids_of, words))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def id_type(path: str) -> str:
    """The smallest unsigned type that holds every id of a vocabulary."""
    return "<u2" if word_encoder(path).size <= 1 << 16 else "<u4"
