"""Encode texts word by word, keeping the results for words seen before."""

from __future__ import annotations

from collections.abc import Callable, Iterator

#: Words held by a worker, about 100 MB.
CACHE_WORDS = 500_000


class WordCache:
    """Maps each word of a text to bytes and joins them.

    ``encode`` gets a list of new words and returns a value for each. The
    cache starts anew when it is full, so memory stays bounded; frequent words
    are back at once.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], limit: int = CACHE_WORDS):
        self.encode, self.limit, self.known = encode, limit, {}

    def join(self, texts: list[bytes]) -> Iterator[bytes]:
        """For each text, the values of its words (cut at ASCII white space) one after another."""
        words = [text.split() for text in texts]
        if len(self.known) > self.limit:
            self.known.clear()
        new = list(set().union(*words) - self.known.keys())
        self.known.update(zip(new, self.encode(new), strict=True))
        get = self.known.__getitem__
        for line in words:
            yield b"".join(map(get, line))
