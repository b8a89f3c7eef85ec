"""A bounded memory of computed values for Python workers."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """``compute`` with its values kept; of values that are full, the ones in use stay.

    Values are held in two halves of ``size`` entries.  When the newer half is full it
    becomes the older one, and values that are asked for again move over.
    """

    def __init__(self, compute: Callable, size: int) -> None:
        super().__init__()
        self._compute, self._size, self._older = compute, size, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._size:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value
