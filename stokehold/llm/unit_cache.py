"""Token ids of text units that were encoded before.

Words repeat, so an encoder that works on units whose tokens don't depend on
their neighbours runs once for each distinct unit. The ids of all units lie in
one array, from which numpy copies the ids of whole texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Hashable, Iterable

import numpy as np

from stokehold.llm.flat import ragged

CACHE_BYTES = 64 << 20
ENTRY_BYTES = 200  # a table entry, its number and the head of its text


class UnitCache(dict):
    """Unit -> its number; ``encode`` gives the ids of a unit on its first use.

    The cache starts anew before a call once it holds more than ``limit``
    bytes, so a worker's memory does not grow with the texts it has seen.
    """

    def __init__(self, encode: Callable[[Hashable], Iterable[int]], limit: int = CACHE_BYTES):
        super().__init__()
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.ends, self.bytes = array("i"), array("q", [0]), 0

    def __missing__(self, unit: Hashable) -> int:
        ids = self.encode(unit)
        self[unit] = number = len(self.ends) - 1
        self.ids.extend(ids)
        self.bytes += ENTRY_BYTES + 4 * (len(self.ids) - self.ends[-1])
        self.ends.append(len(self.ids))
        return number

    def ids_of(self, unit: Hashable) -> array:
        """The ids of one unit."""
        number = self[unit]
        return self.ids[self.ends[number]:self.ends[number + 1]]

    def texts(self, texts: Iterable[Iterable[Hashable]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each; a text is a run of units."""
        if self.bytes > self.limit:
            self.forget()
        numbers, counts = array("q"), []
        for units in texts:
            before = len(numbers)
            numbers.extend(map(self.__getitem__, units))
            counts.append(len(numbers) - before)
        numbers, ends, ids = (np.asarray(x) for x in (numbers, self.ends, self.ids))  # views, not copies
        starts = ends[numbers] if len(numbers) else np.zeros(0, np.int64)
        sizes = (ends[numbers + 1] - starts) if len(numbers) else starts
        upto = np.concatenate([[0], np.cumsum(sizes)])
        borders = upto[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        out = ids[ragged(starts, sizes)] if len(starts) else np.zeros(0, np.int32)
        return out.astype(np.int32), np.diff(borders)
