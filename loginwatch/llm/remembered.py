"""Remembers results for keys that recur, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Generic, TypeVar

K = TypeVar("K")
V = TypeVar("V")


class Remembered(Generic[K, V]):
    """Results of ``learn``, none of them ``None``, for the keys asked for lately.

    Two dictionaries take turns: once the newer one holds ``most`` keys, it becomes the older
    one and what was in that is forgotten, unless it is asked for again. So new keys are
    always learnt, however many there are.
    """

    def __init__(self, learn: Callable[[list[K]], Iterable[V]], most: int) -> None:
        self.learn, self.most = learn, most
        self.newer: dict[K, V] = {}
        self.older: dict[K, V] = {}

    def of(self, keys: list[K]) -> list[V]:
        """The result for each of ``keys``."""
        found = list(map(self.newer.get, keys))
        if None in found:
            if len(self.newer) >= self.most:
                self.newer, self.older = {}, self.newer
            at = [i for i, result in enumerate(found) if result is None]
            missing = [keys[i] for i in at]
            results = dict(zip(missing, map(self.older.get, missing), strict=True))
            new = [key for key, result in results.items() if result is None]
            results.update(zip(new, self.learn(new), strict=True))
            self.newer |= results
            for i, key in zip(at, missing, strict=True):
                found[i] = results[key]
        return found
