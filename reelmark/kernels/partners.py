"""Co-occurrence aggregation kernel for finding movies rated by the same users."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def add_up_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences and sum rating products for movie pairs with ``partner > place``.

    Each row holds one ``rating`` of the movie at index ``place``, plus the same user's co-rated
    movies (``partners``) and their ratings. Rows must be sorted by ``place``. Pairs with fewer than
    ``needed`` co-occurrences are dropped unless the count may be partial, because the movie may
    have more rows in another shard (``n_lanes > 1``) or in an adjacent batch.
    """
    for batch in batches:
        movie_idx = batch["place"].to_numpy()
        is_partial = np.isin(movie_idx, [*movie_idx[:1], *movie_idx[-1:]]) | (
            batch["n_lanes"].to_numpy() > 1
        )
        row_idx = pc.list_parent_indices(batch["partners"]).to_numpy()
        pairs = pa.table(
            {
                "place": movie_idx[row_idx],
                "partner": batch["partners"].flatten(),
                "row": row_idx,
                "product": batch["rating"].to_numpy()[row_idx]
                * _decode_ratings(batch, row_idx),
            }
        )
        sums = pairs.group_by(["place", "partner"], use_threads=False).aggregate(
            [([], "count_all"), ("product", "sum"), ("row", "min")]
        )
        sums = sums.rename_columns({"count_all": "n_shared", "product_sum": "product"})
        first_row = sums["row_min"].to_numpy()
        min_shared = batch["needed"].to_numpy()[first_row]
        is_candidate = is_partial[first_row] | (
            sums["n_shared"].to_numpy() >= min_shared
        )
        is_ordered = sums["partner"].to_numpy() > sums["place"].to_numpy()
        candidates = sums.append_column("needed", [min_shared]).filter(
            is_ordered & is_candidate
        )
        yield from candidates.select(
            ["place", "partner", "n_shared", "product", "needed"]
        ).to_batches()


def _decode_ratings(batch: pa.RecordBatch, row_idx: np.ndarray) -> np.ndarray:
    """Decode partner ratings from ``halves``, filling zeros from the row's ``odd_marks`` in order."""
    ratings = batch["halves"].flatten().to_numpy() / 2
    missing_idx = np.flatnonzero(ratings == 0)
    parent_rows = row_idx[missing_idx]
    fallback = batch["odd_marks"]
    positions = np.arange(len(missing_idx)) - np.searchsorted(parent_rows, parent_rows)
    ratings[missing_idx] = fallback.values.to_numpy()[
        fallback.offsets.to_numpy()[parent_rows] + positions
    ]
    return ratings
