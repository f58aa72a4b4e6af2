"""Bootstrap each movie's mean rating by resampling its rating histogram."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MOVIES_PER_BATCH = 256


def redraw_means(
    batches: Iterator[pa.RecordBatch], n_redraws: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Replace each movie's ``levels`` histogram with ``n_redraws`` bootstrap ``means``.

    Means are rounded half up and stored as integer hundredths. Sampling depends only on the seed
    and the movie, so task retries produce the same results.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, MOVIES_PER_BATCH):
            chunk = batch.slice(start, MOVIES_PER_BATCH)
            means = [
                _bootstrap_means(
                    histogram,
                    n_redraws,
                    np.random.default_rng([seed, movie_id % 2**64]),
                )
                for movie_id, histogram in zip(
                    chunk["movie_id"].to_pylist(), chunk["levels"]
                )
            ]
            column = pa.array(means, pa.list_(pa.int32()))
            yield chunk.drop_columns("levels").append_column("means", column)


def _bootstrap_means(
    histogram: pa.ListScalar, n_redraws: int, rng: np.random.Generator
) -> np.ndarray:
    ratings, counts = (field.to_numpy() for field in histogram.values.flatten())
    n_votes = counts.sum()
    sums = rng.multinomial(n_votes, counts / n_votes, n_redraws) @ ratings
    return np.floor(np.round(100 * sums / n_votes, 10) + 0.5).astype(np.int32)
