"""Fast byte-level BPE over many texts: values of space-separated chunks are kept and joined.

A byte-level tokenizer splits a text before tokenizing the parts, and always right before a
single space between two other characters.  So what it makes of " word," does not depend on
the text around it, and each different chunk needs to be worked out once per process.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

#: Kept chunks take about 150 bytes each; beyond this number the table starts anew.
MAX_CHUNKS = 1_000_000
#: Characters of text that are split at a time.
SLICE_CHARS = 1_000_000


class ChunkedEncoder:
    """Encodes texts through a table of chunks.

    ``encode`` works out the values of whole strings and ``join`` adds up the values of the
    parts of a text.  Texts with longer runs of white space, or with one of ``specials``
    in them, go to ``encode`` as they are.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Any]],
                 join: Callable[[list[Any]], Any], specials: Sequence[str] = ()) -> None:
        self.encode, self.join, self.specials = encode, join, tuple(specials)
        self.table: dict[str, Any] = {}

    def __call__(self, texts: Sequence[str]) -> list[Any]:
        found: list[Any] = []
        start = chars = 0
        for end, text in enumerate(texts, 1):
            chars += len(text)
            if chars >= SLICE_CHARS or end == len(texts):
                found += self._slice(texts[start:end])
                start, chars = end, 0
        return found

    def _slice(self, texts: Sequence[str]) -> list[Any]:
        if len(self.table) > MAX_CHUNKS:
            self.table.clear()
        split = [text.split(" ") for text in texts]
        new = set().union(*(parts[1:] for parts in split)).difference(self.table)
        new = [chunk for chunk in new if chunk and not chunk[0].isspace()]
        self.table.update(zip(new, self.encode([" " + chunk for chunk in new])))

        heads = self.encode([parts[0] for parts in split])
        found, whole = [], []
        for place, (text, parts) in enumerate(zip(texts, split)):
            try:
                if any(special in text for special in self.specials):
                    raise KeyError
                found.append(self.join([heads[place], *map(self.table.__getitem__, parts[1:])]))
            except KeyError:
                found.append(None)
                whole.append(place)
        for place, value in zip(whole, self.encode([texts[place] for place in whole])):
            found[place] = value
        return found
