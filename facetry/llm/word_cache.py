"""Token ids of texts from the ids of their distinct words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from itertools import islice

import numpy as np


def gather(values: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the groups of ``values`` named by ``places``; also where each one ends."""
    begins = np.cumsum(sizes) - sizes
    taken = sizes[places]
    ends = np.cumsum(taken)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[places] - (ends - taken), taken)], ends


class WordCache:
    """Remembers the ids of words between blocks of texts, up to ``limit`` words.

    ``encode`` gives the ids of a list of words in a row and the number of ids
    of each.  The cache only saves work: emptying it changes no result.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000) -> None:
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.index: dict[Hashable, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def texts(self, texts: Iterable[list]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as lists of words, in a row, and where each text's begin (and the last ends)."""
        if len(self.index) > self.limit:
            self.clear()
        known = len(self.index)
        places = [np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)) for words in texts]
        if len(self.index) > known:
            ids, sizes = self.encode(list(islice(self.index, known, None)))
            self.ids, self.sizes = np.concatenate([self.ids, ids.astype(np.int32)]), np.concatenate([self.sizes, sizes])
        flat, ends = gather(self.ids, self.sizes, np.concatenate([np.zeros(0, np.int64), *places]))
        return flat, np.append(0, ends)[np.cumsum([0] + [len(p) for p in places])]
