"""Words as stable 64-bit codes, the same in every task."""

from __future__ import annotations

import numpy as np
import xxhash

KEPT_WORDS = 1_000_000


class WordCodes(dict):
    """Codes of words by word; starts anew when it holds ``KEPT_WORDS``, so its memory is bounded."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return code

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that close ones end far apart."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))
