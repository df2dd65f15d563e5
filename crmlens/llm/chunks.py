"""Texts as chunks that tokenizers treat each on their own, and stores of what is known about chunks."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np

STORE_CHARS = 1 << 25  # of the chunks kept, each counted with CHUNK_CHARS more
CHUNK_CHARS = 100


def places_of(sizes: np.ndarray) -> np.ndarray:
    """Where each of several things in a row begins, and where the last one ends."""
    out = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=out[1:])
    return out


def chunks(text: str, space: str) -> list[str]:
    """`text` cut before every `space`; one that follows white space stays with it."""
    if re.search(rf"[\s{space}]{space}", text):
        return re.split(rf"(?<=[^\s{space}])(?={space})", text)
    first, *rest = text.split(space)
    return [first, *(space + x for x in rest)] if first else [space + x for x in rest]


class Numbered(dict):
    """Numbers chunks from 0 in the order they are first asked for; `new` collects those that nothing is known of yet."""

    def __init__(self, room: int = STORE_CHARS):
        self.new: list[str] = []
        self.size, self.room = 0, room

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        self.size += len(chunk) + CHUNK_CHARS
        return number

    def of(self, found: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))

    @property
    def full(self) -> bool:
        return self.size > self.room


class Ragged:
    """Lists of numbers, kept one after the other, and gathered by their places."""

    def __init__(self, dtype: type):
        self.values, self.ends, self.n = np.zeros(1 << 16, dtype), np.zeros(1 << 12, np.int64), 0

    def extend(self, lists: list) -> None:
        """Append lists; the first one ever appended has place 0."""
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        self.add(np.fromiter(chain.from_iterable(lists), self.values.dtype, int(lengths.sum())), lengths)

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        """Append lists that are given in one array, with their lengths."""
        at, ends = self.ends[self.n], self.ends[self.n] + places_of(lengths)
        while len(self.ends) <= self.n + len(lengths):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while len(self.values) < ends[-1]:
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        self.values[at : ends[-1]] = values
        self.ends[self.n : self.n + len(ends)] = ends
        self.n += len(lengths)

    def lengths(self, places: np.ndarray) -> np.ndarray:
        return self.ends[places + 1] - self.ends[places]

    def gathered(self, places: np.ndarray) -> np.ndarray:
        """The values of all lists at `places`, in that order."""
        lengths = self.lengths(places)
        before = np.cumsum(lengths) - lengths
        return self.values[np.arange(int(lengths.sum())) + np.repeat(self.ends[places] - before, lengths)]
