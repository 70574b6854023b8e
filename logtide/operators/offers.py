"""The best offers for many customers at once, as a product of two matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Customers whose scores a task works out together.
CUSTOMERS = 1_000


def best_offers(likeness: np.ndarray, offers: int):
    """Function of batches with ``customerId`` and the numbers of the ``items`` bought (from
    1): the items most like those bought.  Equal scores keep the order of the items."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, CUSTOMERS) for b in batches for i in range(0, b.num_rows, CUSTOMERS)):
            items = batch["items"]
            bought = np.zeros((len(items), len(likeness)))
            bought[items.value_parent_indices().to_numpy(), items.flatten().to_numpy() - 1] = 1.0
            scores = np.where(bought > 0, 0.0, bought @ likeness)
            # Sums in another order differ in their last digits, which must not decide a tie.
            best = np.argsort(-np.round(scores, 9), axis=1, kind="stable")[:, :offers]
            found = np.take_along_axis(scores, best, axis=1)
            row, rank = np.nonzero(found > 0)
            yield pa.RecordBatch.from_pydict({
                "customerId": batch["customerId"].take(pa.array(row)), "other": (best[row, rank] + 1).astype(np.int32),
                "score": found[row, rank], "rank": (rank + 1).astype(np.int32)})

    return choose
