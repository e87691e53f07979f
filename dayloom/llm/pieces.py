"""Split texts where a byte-level tokenizer always starts a new token, so that each
distinct piece is tokenized once and then counted or copied.

A cut lies before a single space that a visible character follows, or after a line
break between visible characters. Tokens of the byte-level pattern never cross such a
place, so the tokens of a text are those of its pieces in turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from dayloom.llm.words import Text, range_hash, slices

#: Bytes that may begin a character other than white space. Left out are lead bytes of
#: characters beyond ASCII that may be white space.
_OPENS = np.zeros(256, bool)
_OPENS[0x21:0x7F] = True
_OPENS[0xC3:0xF5] = True
_OPENS[[0xE1, 0xE2, 0xE3]] = False
_PRINTED = np.zeros(256, bool)
_PRINTED[0x21:0x7F] = True


def cuts(text: Text) -> np.ndarray:
    """Byte positions where pieces start, the start of each non-empty row included."""
    data = text.data
    opens = _OPENS[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = (data[:-1] == 0x20) & opens[1:]
    starts[2:-1] |= _PRINTED[data[:-2]] & (data[1:-1] == 0x0A) & opens[2:]
    # A row's own end is an end of text to the tokenizer, so what lies across two rows
    # does not matter: the row start is a cut in any case.
    starts[text.offsets[:-1]] = True
    return np.flatnonzero(starts[:-1])


class PieceCache:
    """What ``make`` returns for each distinct piece, kept between batches of a task.

    ``make`` takes a list of strings and returns one value for each. The cache is
    emptied when it holds ``limit`` pieces, so its memory is bounded.
    """

    def __init__(self, make: Callable[[list[str]], list], limit: int = 400_000):
        self.make, self.limit, self.known = make, limit, {}

    def rows(self, texts: pa.Array) -> Iterator[tuple[Text, list, np.ndarray, np.ndarray]]:
        """Per run of rows: values of the distinct pieces, the index of each piece's
        value in the order of the text, and each row's first piece."""
        for text in slices(texts):
            start = cuts(text)
            end = np.append(start[1:], len(text.data))
            index, keys = pd.factorize(range_hash(text.prefix_hash(), start, end))
            where = np.zeros(len(keys), np.int64)
            where[index] = np.arange(len(index))
            if len(self.known) > self.limit:
                self.known.clear()
            keys = keys.tolist()
            known = self.known
            new = [i for i, key in enumerate(keys) if key not in known]
            if new:
                data = text.data.tobytes()
                made = self.make([data[start[w]:end[w]].decode() for w in where[new]])
                known.update(zip((keys[i] for i in new), made))
            yield text, [known[key] for key in keys], index, np.searchsorted(start, text.offsets)
