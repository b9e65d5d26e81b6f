"""Finding stretches of text that repeat a few words over and over.

A run is a stretch of words that equal the word a period before them, for at
least four periods.  On a grid of every p-th word a run with period p has four
equal words in a row, which is what candidates are found by.  How far a
candidate's repetition goes to either side is the longest common extension of
two places in the text.  A run-length grammar answers that: blocks of equal
symbols and pairs of neighbours are replaced by new symbols in turn, always
the same way for the same content, so long equal stretches have few symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents are worked on in groups of about this many words.
WORDS_AT_ONCE = 1 << 18
PERIODS, LEAST_WORDS = 4, 6
RUN = "array<struct<start:long,length:long,period:long>>"


@dataclass(frozen=True)
class Level:
    """The symbols of one step of the grammar, and how those of the next step are made of them."""

    symbols: np.ndarray
    #: Symbol of the next step that each belongs to, and the first symbol of each of those (with an end).
    parent: np.ndarray
    first: np.ndarray
    is_block: bool


class RunLengthGrammar:
    """Longest common extensions of places in a sequence whose last symbol occurs once."""

    def __init__(self, sequence: np.ndarray):
        self.levels: list[Level] = []
        symbols, chance = np.asarray(sequence, np.int64), np.random.default_rng(13)
        names = int(symbols.max(initial=0)) + 1
        while len(symbols) > 1 and np.bincount(symbols).max() > 1:
            symbols, names = self._compress(symbols, names, symbols[1:] != symbols[:-1], True)
            is_left = chance.random(names) < 0.5
            joined = is_left[symbols[:-1]] & ~is_left[symbols[1:]]
            symbols, names = self._compress(symbols, names, ~joined, False)
        self.top = symbols

    def _compress(self, symbols: np.ndarray, names: int, begins: np.ndarray, is_block: bool) -> tuple[np.ndarray, int]:
        """Replace the groups that begin at the first symbol and where ``begins`` is set by one symbol each."""
        first = np.r_[0, np.flatnonzero(begins) + 1, len(symbols)]
        sizes = np.diff(first)
        self.levels.append(Level(symbols, np.repeat(np.arange(len(sizes)), sizes), first, is_block))
        above, several = symbols[first[:-1]], np.flatnonzero(sizes > 1)
        if len(several):
            more = sizes[several] if is_block else symbols[first[several] + 1]
            _, found = np.unique(above[several] * (more.max() + 1) + more, return_inverse=True)
            above = above.copy()
            above[several] = names + found
            names += int(found.max()) + 1
        return above, names

    def extension(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols from ``one`` on equal those from ``other`` on, for arrays of different places."""
        x, y = one.copy(), other.copy()
        stopped = np.full(len(x), len(self.levels))
        for depth, level in enumerate(self.levels):
            climbing = np.flatnonzero(stopped > depth)
            a, b = x[climbing], y[climbing]
            up_a, up_b = level.parent[a], level.parent[b]
            within = (level.first[up_a] < a) | (level.first[up_b] < b)
            differ = level.symbols[a] != level.symbols[b]
            # inside a group: go on to where the shorter rest of the two groups ends
            rest_a, rest_b = level.first[up_a + 1] - a, level.first[up_b + 1] - b
            step = np.where(within & ~differ, np.minimum(rest_a, rest_b), 0)
            stops = differ | (within & (rest_a != rest_b))
            x[climbing] = np.where(stops, a + step, up_a + (step > 0))
            y[climbing] = np.where(stops, b + step, up_b + (step > 0))
            stopped[climbing[stops]] = depth
        for depth in range(len(self.levels) - 1, -1, -1):
            level, falling = self.levels[depth], np.flatnonzero(stopped > depth)
            up_a, up_b = x[falling], y[falling]
            a, b = level.first[up_a], level.first[up_b]
            same = level.symbols[a] == level.symbols[b]
            shorter = np.minimum(level.first[up_a + 1] - a, level.first[up_b + 1] - b) if level.is_block else 1
            x[falling], y[falling] = a + same * shorter, b + same * shorter
        return x - one


def _grid_candidates(words: np.ndarray, period: int) -> np.ndarray:
    """Places on the grid of every ``period``-th word where as many equal words as a run must have begin."""
    same = words[period::period] == words[:-period:period]
    held = same[:len(same) - PERIODS + 2].copy()
    for ahead in range(1, PERIODS - 1):
        held &= same[ahead:len(same) - PERIODS + 2 + ahead]
    return np.flatnonzero(held) * period


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, length, period) of all runs in ``words``, by start and period.

    ``words`` holds small whole numbers; the last one, like any other that
    separates texts, occurs once.  No text has more than ``longest`` words.
    """
    candidates = [(p, _grid_candidates(words, p)) for p in range(1, longest // PERIODS + 1)]
    candidates = [(p, places) for p, places in candidates if len(places)]
    if not candidates:
        return np.empty((0, 3), np.int64)
    periods = np.repeat([p for p, _ in candidates], [len(places) for _, places in candidates])
    places = np.concatenate([places for _, places in candidates])
    ahead = RunLengthGrammar(words)
    # the same to the left; a new symbol ends the reversed sequence
    behind, last = RunLengthGrammar(np.r_[words[::-1], words.max() + 1]), len(words) - 1
    found = np.empty((0, 3), np.int64)
    covered_to, covered_by = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    for octave in range(int(periods.max()).bit_length()):
        # within a run, multiples of its period would only find it again
        chosen = (periods >> octave) == 1
        place, period = places[chosen], periods[chosen]
        again = (period % covered_by[place] == 0) & (covered_to[place] > place + (PERIODS - 1) * period)
        place, period = place[~again], period[~again]
        if not len(place):
            continue
        start = place - behind.extension(last - place + 1, last - place - period + 1)
        end = place + period + ahead.extension(place, place + period)
        long_enough = end - start >= np.maximum(LEAST_WORDS, PERIODS * period)
        new = np.unique(np.stack([start, end - start, period], axis=1)[long_enough], axis=0)
        for begin, length, p in new.tolist():
            if begin + length > covered_to[begin:begin + length].min():
                covered_to[begin:begin + length], covered_by[begin:begin + length] = begin + length, p
        found = np.concatenate([found, new])
    # a stretch found with several periods has the smallest
    found = found[np.lexsort(found.T[::-1])]
    return found[np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)]] if len(found) else found


def _grouped(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups of texts with about ``WORDS_AT_ONCE`` words."""
    group, held = [], 0
    for text in texts:
        group.append((text.as_py() or "").encode().split())  # at ASCII white space only
        held += len(group[-1])
        if held >= WORDS_AT_ONCE:
            yield group
            group, held = [], 0
    if group:
        yield group


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs in each text, given as its words."""
    names: dict[bytes, int] = {}
    starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
    numbers = np.empty(starts[-1], np.int64)
    for words, start in zip(texts, starts.tolist()):
        numbers[start:start + len(words)] = [names.setdefault(word, len(names)) for word in words]
    numbers[starts[1:] - 1] = len(names) + np.arange(len(texts))  # a separator after each text
    found = find_runs(numbers, max(map(len, texts)))
    text = np.searchsorted(starts, found[:, 0], "right") - 1
    found[:, 0] -= starts[text]
    return np.split(found, np.searchsorted(text, np.arange(1, len(texts))))


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period in words) and collapsed text for each row of ``docs`` (doc_id, text).

    A run's period is the smallest that its words have.  It has at least four
    periods and six words, and no word beside it goes on with the period.  Runs
    are sorted by start and period.  In the collapsed text, words of a run
    after its first period are left out and the others joined by one space.

    Words are separated by ASCII white space.  A null or empty text has no
    runs and an empty collapsed text.  Repeated rows are returned each; an
    empty table gives no rows.  Other columns are ignored.
    """
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in _grouped(batch["text"]):
                runs = runs_of_texts(texts)
                table = np.concatenate(runs)
                ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
                fields = pa.StructArray.from_arrays([pa.array(column) for column in table.T], fields=list(run_type.value_type))
                left = pa.array([collapsed(w, r).decode() for w, r in zip(texts, runs)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(texts)), pa.ListArray.from_arrays(pa.array(ends), fields), left],
                    ["doc_id", "runs", "collapsed"])
                row += len(texts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        searched, f"doc_id long, runs {RUN}, collapsed string")
