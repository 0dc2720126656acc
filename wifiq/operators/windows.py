"""Trailing windows cut from the rows of clients, many run hours at a time.

A client's rows arrive as one list.  Sorted by time, each window is a stretch
of neighbouring rows, so the windows of a whole Arrow batch are found and
summarised with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lists taken together, and values sorted together; both only bound memory.
LISTS, VALUES = 1_000, 1 << 17


def ranked(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's place among the sorted distinct values (NULL: -1), and those values."""
    coded = (column.cast(pa.int8()) if pa.types.is_boolean(column.type) else column).dictionary_encode()
    by_value = pc.sort_indices(coded.dictionary)
    places = np.empty(len(by_value) + 1, "i8")
    places[by_value.to_numpy()] = np.arange(len(by_value))
    places[-1] = -1
    return places[coded.indices.fill_null(-1).to_numpy()], coded.dictionary.take(by_value)


def numbers(rows: pa.StructArray, names: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The named fields as floats, one line each, and how many values that are not NULL precede each row."""
    columns = [rows.field(c) for c in names]
    before = np.zeros((len(names), len(rows) + 1), "i8")
    for line, c in zip(before, columns, strict=True):
        np.cumsum(c.is_valid().to_numpy(zero_copy_only=False), out=line[1:])
    return np.array([c.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False) for c in columns]), before


def windows_of(lists: np.ndarray, first: np.ndarray, last: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """List, run, first row and end of every window with rows.

    Row i, of list lists[i], lies in the windows of runs first[i]..last[i];
    a list has the runs from its `start` on, `length` of them.
    """
    ends = np.searchsorted(lists, np.arange(len(start) + 1))
    low = np.maximum(start, first[ends[:-1]])
    runs = np.maximum(np.minimum(start + length - 1, last[ends[1:] - 1]) - low + 1, 0)
    of = np.repeat(np.arange(len(start)), runs)
    run = np.arange(len(of)) + np.repeat(low - (np.cumsum(runs) - runs), runs)
    zero, span = first.min(), last.max() - first.min() + 1
    wanted = of * span + run - zero
    left = np.searchsorted(lists * span + last - zero, wanted, "left")
    right = np.searchsorted(lists * span + first - zero, wanted, "right")
    held = right > left
    return of[held], run[held], left[held], right[held]


def blocks(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Windows with equally many rows, which can be sorted at once, and that number."""
    by_size = np.argsort(sizes, kind="stable")
    for block in np.split(by_size, np.flatnonzero(np.diff(sizes[by_size])) + 1):
        n = int(sizes[block[0]]) if len(block) else 1
        step = max(1, VALUES // n)
        yield from ((block[i:i + step], n) for i in range(0, len(block), step))


def summaries(batches: Iterator[pa.RecordBatch], columns: Sequence[str], length: int, medians: dict[str, str],
              sums: dict[str, str], maxima: Sequence[str], labels: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """One row per list and run: lower medians, sums and maxima of the window's rows, and labels of its latest.

    `_rows` holds a client's rows with the runs `_a`.._b that see them, and
    `_start` its first run.  Among tied latest rows a label takes its smallest
    value.  Of the other columns those named in `columns` are repeated.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, LISTS):
            found = summary(batch.slice(at, LISTS), length, medians, sums, maxima, labels)
            yield pa.RecordBatch.from_arrays([found[c] for c in columns], list(columns))


def summary(batch: pa.RecordBatch, length: int, medians: dict[str, str], sums: dict[str, str],
            maxima: Sequence[str], labels: dict[str, str]) -> dict[str, pa.Array]:
    """The columns that `summaries` gives for some lists."""
    column = batch.column("_rows")
    lists, rows = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy()), column.flatten()
    ties = np.array([lists, rows.field("_time").to_numpy(), ranked(rows.field("tag"))[0], ranked(rows.field("client_type"))[0]])
    order = np.lexsort(ties[::-1])
    rows, ties = rows.take(pa.array(order)), ties[:, order]
    of, run, left, right = windows_of(lists, rows.field("_a").to_numpy(), rows.field("_b").to_numpy(), batch.column("_start").to_numpy(), length)

    values, known = numbers(rows, list(medians.values()))
    parts, given = numbers(rows, list(sums.values()))
    parts = np.where(np.diff(given) > 0, parts, 0.0)
    codes, names = zip(*(ranked(rows.field(c)) for c in maxima), strict=True)
    known, given = known[:, right] - known[:, left], given[:, right] - given[:, left]
    middle, total, top = np.empty(known.shape), np.empty(given.shape), np.empty((len(maxima), len(of)), "i8")
    for some, n in blocks(right - left):
        cuts = (np.lib.stride_tricks.sliding_window_view(x, n, axis=1)[:, left[some]] for x in (values, parts, np.array(codes)))
        place = np.maximum(known[:, some] - 1, 0) // 2  # NULLs are NaN here, and sorted to the end
        middle[:, some] = np.take_along_axis(np.sort(next(cuts)), place[..., None], -1)[..., 0]
        total[:, some], top[:, some] = next(cuts).sum(-1), next(cuts).max(-1)

    # Rows that tie in time, band and kind share their smallest labels.
    begins = np.flatnonzero(np.r_[True, (np.diff(ties) != 0).any(0)])
    tie = np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(order)]))[right - 1]
    out = {c: batch.column(c).take(pa.array(of)) for c in batch.schema.names if c != "_rows"}
    out |= {"run": pa.array(run), "rows": pa.array(right - left)}
    for (name, source), x, n in zip([*medians.items(), *sums.items()], [*middle, *total], [*known, *given], strict=True):
        out[name] = pa.array(x, mask=n == 0).cast(rows.field(source).type, safe=False)
    out |= {c: named.take(pa.array(x, mask=x < 0)) for c, x, named in zip(maxima, top, names, strict=True)}
    for name, source in labels.items():
        code, named = ranked(rows.field(source))
        least = np.minimum.reduceat(np.where(code < 0, len(named), code), begins)[tie]
        out[name] = named.take(pa.array(least, mask=least == len(named))).cast(rows.field(source).type)
    return out
