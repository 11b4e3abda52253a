"""Rolling statistics of many columns at once, over rows that arrive in order.

A batch is followed by the next one of the same series, so the last rows of each are kept
for the frames that begin in them. Nothing else is held, however long a series is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _frames(values: np.ndarray, filled: np.ndarray, place: np.ndarray, window: int, spread: bool):
    """Values in each frame with their mean and sum of squared deviations, taken from the oldest row to the newest.

    ``values`` and ``filled`` have a row per column and begin ``window`` rows before the first place.
    """
    # Without nulls, all columns have the same counts.
    filled = filled[:1] if filled.all() else filled
    count = np.zeros((len(filled), len(place)))
    total, mean, squares = (np.zeros((len(values), len(place))) for _ in range(3))
    for back in range(window - 1, -1, -1):
        at = slice(window - back, window - back + len(place))
        used = filled[:, at] & (place > back)
        # What isn't used adds 0.
        total += np.where(used, values[:, at], 0.0)
        count += used
        if spread:
            apart = np.where(used, values[:, at] - mean, 0.0)
            step = apart / np.maximum(count, 1)
            mean += step
            squares += apart * (apart - step)
    return np.broadcast_to(count, total.shape), total, squares


def _finite(values: np.ndarray, missing: np.ndarray, largest: float) -> tuple[np.ndarray, np.ndarray]:
    """Nulls and NaN as 0 and infinities as ``largest`` of their sign; then nothing is missing."""
    values = np.nan_to_num(values, nan=0.0, posinf=largest, neginf=-largest)
    return np.where(missing, 0.0, values), np.zeros_like(missing)


def rolling_batches(
    batches: Iterator[pa.RecordBatch],
    columns: list[str],
    window: int,
    stats,
    place_column: str,
    largest: float | None = None,
    packed: list[str] | None = None,
    carry: list[str] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Each batch without ``place_column`` (a row's number in its series, from 1) and with the statistics of ``columns``.

    ``rm`` is the mean over a row and up to ``window`` - 1 before it, ``rs`` their sample
    deviation (0 below two values), ``dl`` the difference from the value ``window`` rows
    earlier (0 where there is none). Nulls don't count.  ``largest`` asks for finite values,
    in ``columns`` too, and takes the place of infinities.  Finite values can be ``packed``: then a batch
    has only the columns listed there and ``features``, an array of all values and then each column's statistics.
    ``carry`` names the columns to return beside the statistics, if not all.
    """
    values, filled = np.zeros((len(columns), window)), np.zeros((len(columns), window), dtype=bool)
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        new = [batch.column(c) for c in columns]
        values = np.hstack([values[:, -window:], np.array([pc.fill_null(x, 0.0).to_numpy() for x in new]).reshape(-1, n)])
        filled = np.hstack([filled[:, -window:], np.array([x.is_valid().to_numpy(zero_copy_only=False) for x in new], dtype=bool).reshape(-1, n)])
        place = batch.column(place_column).to_numpy()
        found = {}
        with np.errstate(all="ignore"):
            if "rm" in stats or "rs" in stats:
                count, total, squares = _frames(values, filled, place, window, "rs" in stats)
                found["rm"] = total / count, count == 0
                found["rs"] = np.where(count > 1, np.sqrt(squares / (count - 1)), 0.0), np.zeros_like(count, dtype=bool)
            now = values[:, window:]
            before = np.where(filled[:, :n] & (place > window), values[:, :n], now)
            found["dl"] = now - before, ~filled[:, window:]
        own = {}
        if largest is not None:
            found = {stat: _finite(*x, largest) for stat, x in found.items()}
            own = dict(zip(columns, _finite(now, ~filled[:, window:], largest)[0], strict=True))
        if packed is not None:
            made = [own[c] for c in columns] + [found[stat][0][i] for i in range(len(columns)) for stat in stats]
            rows = np.array(made).reshape(-1, n).T
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(made), pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in packed], lists], names=[*packed, "features"])
            continue
        names = [c for c in batch.schema.names if c != place_column] if carry is None else list(carry)
        arrays = [pa.array(own[c]) if c in own else batch.column(c) for c in names]
        for i, c in enumerate(columns):
            for stat in ("rm", "rs", "dl"):
                if stat in stats:
                    result, missing = found[stat]
                    arrays.append(pa.array(result[i], mask=missing[i]))
                    names.append(f"{c}_{stat}")
        yield pa.RecordBatch.from_arrays(arrays, names=names)
