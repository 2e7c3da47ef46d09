"""Texts as words that tokenizers treat one by one, and what a worker remembers of them.

No public tokenizer used here joins a character with a space that follows it.
A text can therefore be cut in front of every space that follows something
other than white space, and each distinct word needs to be encoded only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

# White space before a space: such a space does not begin a word.
LOOSE = re.compile(r"\s ")
# From a space up to the next one that does not follow white space.
WORD = re.compile(r" (?:[^ ]+|(?<=\s) )*")

REMEMBERED_BYTES = 256 * 2**20


def one_thread() -> None:
    """Keep the tokenizers library to the one core that the task has, unless the user has set this."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def words(text: str) -> list[str]:
    """The words of a text; joined by spaces, they give it back."""
    if LOOSE.search(text) or text.startswith(" "):
        return [w[1:] for w in WORD.findall(f" {text}")]
    return text.split(" ")


class WordMemory(dict):
    """Entries of the words met lately, at most ``REMEMBERED_BYTES`` of them.

    ``learn`` makes the entries of new words as (word, entry, bytes). When half
    of the space is full, words that were not met since the last time are
    forgotten, so that frequent ones stay.
    """

    def __init__(self, learn: Callable[[list[str]], Iterable[tuple[str, object, int]]]):
        super().__init__()
        self.learn, self.older, self.size = learn, {}, 0

    def meet(self, own: list[list[str]]) -> None:
        """Make sure that all words of these texts have entries."""
        if self.size > REMEMBERED_BYTES // 2:
            self.older, self.size = dict(self), 0
            self.clear()
        new = set().union(*own) - self.keys()
        back = new & self.older.keys()
        for word in back:
            self[word] = self.older[word]
        self.size += REMEMBERED_BYTES // 2 * len(back) // max(len(self.older), 1)
        if new := list(new - back):
            for word, entry, size in self.learn(new):
                self[word] = entry
                self.size += size
