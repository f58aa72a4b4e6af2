"""Compute user and movie offsets (bias terms) from per-block partial sums.

Each ratings block sends its partial sums to the block that owns the user or movie. The owner
aggregates them and returns the offsets to each sender, in the order that sender listed its ids.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmark.kernels.parcels import deal, pack, pack_ids, unpack_all, unpack_ids

PARTIAL_SUMS_SCHEMA = "block int, sender int, ids binary, counts binary, sums binary"
OFFSET_UPDATES_SCHEMA = "block int, sender int, key string, offsets binary"
OFFSETS_SCHEMA = "movie_id bigint, offset double"

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OffsetSums:
    """Compute each offset as the sum of residuals divided by the damped count.

    A residual is the rating minus the global mean and the other side's (user or movie) offset.
    """

    mean: float
    damping: Mapping[str, int]
    n_blocks: int

    def report_movies(
        self, ratings: pa.Table, updates: pa.Table | None = None
    ) -> pa.Table:
        """Fit the block's user offsets given the movie offsets, and sum the residuals per movie.

        If ``updates`` is None, the user offsets are zero.
        """
        residuals = ratings["rating"].to_numpy() - self.mean
        movies, movie_idx = _factorize_ids(ratings["movie_id"])
        if updates is not None:
            users, user_idx = _factorize_ids(ratings["user_id"])
            sums = np.bincount(
                user_idx, residuals - self._read(updates, "movie_id", movies)[movie_idx]
            )
            offsets = sums / (np.bincount(user_idx) + self.damping["user_id"])
            if len(spread_idx := np.unique(user_idx[ratings["is_spread"].to_numpy()])):
                offsets[spread_idx] = self._read(updates, "user_id", users[spread_idx])
            residuals -= offsets[user_idx]
        return self._report(ratings, movies, movie_idx, residuals)

    def report_users(self, ratings: pa.Table, updates: pa.Table) -> pa.Table:
        """Return partial residual sums for users whose ratings are spread across blocks."""
        is_spread = ratings["is_spread"].to_numpy()
        movies, movie_idx = _factorize_ids(ratings["movie_id"])
        offsets = self._read(updates, "movie_id", movies)[movie_idx[is_spread]]
        residuals = ratings["rating"].to_numpy()[is_spread] - self.mean - offsets
        return self._report(
            ratings, *_factorize_ids(ratings["user_id"].filter(is_spread)), residuals
        )

    def answer(self, partials: pa.Table, key: str) -> pa.Table:
        """Aggregate one owner block's partial sums and return an offset update for each sender."""
        requested_ids = unpack_ids(partials["ids"])
        _, inverse, offsets = self._add_up(partials, key, requested_ids)
        parts = np.split(offsets[inverse], np.cumsum([*map(len, requested_ids)])[:-1])
        columns = [
            partials["sender"],
            partials["block"],
            [key] * len(parts),
            [*map(pack, parts)],
        ]
        return pa.table(columns, ["block", "sender", "key", "offsets"])

    def movie_offsets(self, partials: pa.Table) -> pa.Table:
        """Return one offset row per movie in an owner block."""
        movies, _, offsets = self._add_up(
            partials, "movie_id", unpack_ids(partials["ids"])
        )
        return pa.table({"movie_id": movies, "offset": offsets})

    def _add_up(
        self, partials: pa.Table, key: str, ids: list[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        unique_ids, inverse = np.unique(np.concatenate(ids), return_inverse=True)
        counts = np.bincount(inverse, unpack_all(partials["counts"], np.int64))
        sums = np.bincount(inverse, unpack_all(partials["sums"]))
        return unique_ids, inverse, sums / (counts + self.damping[key])

    def _report(
        self,
        ratings: pa.Table,
        ids: np.ndarray,
        inverse: np.ndarray,
        residuals: np.ndarray,
    ) -> pa.Table:
        counts = np.bincount(inverse)
        sums = np.bincount(inverse, residuals)
        parts = {owner: idx for owner, idx in enumerate(self._by_home(ids)) if len(idx)}
        return pa.table(
            {
                "block": np.int32([*parts]),
                "sender": pa.repeat(ratings["block"][0], len(parts)),
                "ids": pa.array(
                    [pack_ids(ids[idx]) for idx in parts.values()], pa.binary()
                ),
                "counts": pa.array(
                    [pack(counts[idx]) for idx in parts.values()], pa.binary()
                ),
                "sums": pa.array(
                    [pack(sums[idx]) for idx in parts.values()], pa.binary()
                ),
            }
        )

    def _read(self, updates: pa.Table, key: str, ids: np.ndarray) -> np.ndarray:
        """Read the offsets of the ``ids`` that this block sent partial sums for."""
        sorted_updates = updates.filter(pc.equal(updates["key"], key)).sort_by("sender")
        offsets = np.empty(len(ids))
        offsets[np.concatenate(self._by_home(ids))] = unpack_all(
            sorted_updates["offsets"]
        )
        return offsets

    def _by_home(self, ids: np.ndarray) -> list[np.ndarray]:
        hashes = (ids.view(np.uint64) * HASH_MULTIPLIER >> 32).view(np.int64)
        return deal(hashes % self.n_blocks, self.n_blocks)


def _factorize_ids(ids: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and each input id's index into them."""
    encoded = ids.combine_chunks().dictionary_encode()
    unique_ids, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return unique_ids.astype(np.int64), inverse[encoded.indices.to_numpy()]
