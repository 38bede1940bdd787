"""Python-side helpers for work on words: small lists of texts at a time, and
words that are worked on once per worker."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

BATCH_CHARACTERS = 1 << 20


def text_lists(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about BATCH_CHARACTERS, or of one longer
    text, so that few words exist at once.  NULL becomes an empty text."""
    own, size = [], 0
    for text in texts:
        own.append(text.as_py() or "")
        size += len(own[-1])
        if size >= BATCH_CHARACTERS:
            yield own
            own, size = [], 0
    if own:
        yield own


class Numbered(dict):
    """Numbers words as they are first looked up; ``new`` lists those that
    came since it was last emptied, and ``size`` counts the characters of all."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []
        self.size = 0

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        self.size += len(word)
        return number
