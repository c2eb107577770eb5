"""Per-task kernels for alternating least squares. Each task processes a *lane* (group of blocks).

A block's *owners* are the users or items whose factors it solves for. Their *partners* are the
items they rated, or the users who rated them. The two sides exchange vectors as *messages*. Blocks
and messages are serialized as rows of compressed arrays, large enough to amortize Spark's per-row
overhead and small enough to fit its reusable buffers.

A task holds the partner factors and the hot partners' partial sums in memory, but loads only one
block at a time.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tabmill.arrays import matrix_to_lists, to_matrix
from tabmill.operators.packing import compress, decompress, unpack

MESSAGE_SCHEMA = "block int, content string, sender int, arrays array<binary>"
FACTOR_SCHEMA = "entity_id bigint, n_ratings bigint, factors array<double>"

RATING_RECORD = np.dtype(
    [
        ("owner", np.int64),
        ("partner", np.int64),
        ("rating", np.float64),
        ("copies", np.int64),
        ("partner_home", np.int32),
        ("owner_is_hot", bool),
        ("partner_is_hot", bool),
    ]
)

# Fewer lanes mean fewer copies of each vector to shuffle, but more vectors in a task's memory.
MIN_LANES = 8
BLOCKS_PER_LANE = 32

VALUES_PER_ROW = 16_384
BYTES_PER_BATCH = 2**20
RATINGS_PER_STEP = 8192
N_INITIAL_VECTORS = 8191

# Keeps the system nonsingular when huge ratings would cause the penalty to be lost to rounding.
MIN_RELATIVE_PENALTY = 1e-14

# To prevent overflow in products, ratings are divided by 2**RATING_SHIFT, and the factors in an
# id's equations by the power of two that brings them below 2**FACTOR_BITS. Both scalings are exact.
RATING_SHIFT = 200
FACTOR_BITS = 100


class FitSettings(NamedTuple):
    n_blocks: int
    rank: int
    penalty: float
    seed: int

    @property
    def n_lanes(self) -> int:
        """Lane count. Block b is in lane ``b % n_lanes``, so a lane's id is its first block's id."""
        return min(self.n_blocks, max(MIN_LANES, -(-self.n_blocks // BLOCKS_PER_LANE)))

    def start_factors(self, ids: np.ndarray) -> np.ndarray:
        """Generate random initial factors from the seed and id, so any task can reproduce them."""
        vectors = np.random.default_rng(self.seed).random(
            (N_INITIAL_VECTORS, self.rank)
        )
        return vectors[ids % N_INITIAL_VECTORS]


def _run_offsets(*labels: np.ndarray) -> np.ndarray:
    """Return the offsets of runs in which all ``labels`` are constant. Labels must be >= 0."""
    return np.flatnonzero(np.diff(labels, prepend=-1, append=-1).any(axis=0))


def _row(block: int, content: str, sender: int, arrays: Iterable[np.ndarray]) -> dict:
    header = {"block": np.int32(block), "content": content, "sender": np.int32(sender)}
    return header | {"arrays": list(map(compress, arrays))}


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(map(len, row["arrays"]))
        if n_bytes >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _filter_by_content(content: str, rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["content"] == content]


class _Vectors:
    """Factor vectors or flattened normal equations, indexed by unique id."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = pd.Index(ids), values

    def places(self, lookup_ids: np.ndarray) -> np.ndarray:
        indices = self.ids.get_indexer(lookup_ids)
        if (indices < 0).any():
            raise KeyError(f"no vector for id {lookup_ids[indices.argmin()]}")
        return indices

    def send(
        self, content: str, sender: int, ids: np.ndarray, dest_blocks: np.ndarray
    ) -> Iterator[dict]:
        """Yield messages that route each id's vector to the matching entry of ``dest_blocks``."""
        order = np.argsort(dest_blocks, stable=True)
        ids = ids[order]
        dest_blocks = dest_blocks[order]
        width = self.values.shape[1]
        offsets = _run_offsets(
            dest_blocks, np.arange(len(ids)) * width // VALUES_PER_ROW
        )
        indices = self.places(ids)
        for begin, end in pairwise(offsets):
            vectors = self.values.take(indices[begin:end], axis=0)
            yield _row(dest_blocks[begin], content, sender, [ids[begin:end], vectors])


class _EquationAccumulator(_Vectors):
    """Accumulates partial normal equations per id, rescaled to their largest scaling exponent.

    Only the exponent and the upper triangle of each symmetric matrix are stored.
    """

    def __init__(self, rank: int):
        self._width = rank + 1
        rows, columns = np.triu_indices(self._width)
        self._cells = np.append(rank * self._width, rows * self._width + columns)
        self._mirrored = columns * self._width + rows
        self._powers = np.append(0, np.add(rows < rank, columns < rank, dtype=int))
        self.homes = np.empty(0, np.int32)
        super().__init__(np.empty(0, np.int64), np.empty((0, len(self._cells))))

    @classmethod
    def of_parcels(cls, messages: list[dict], rank: int) -> Self:
        acc = cls(rank)
        acc._extend(
            np.unique(unpack((message["arrays"][0] for message in messages), np.int64))
        )
        for ids, partials in map(itemgetter("arrays"), messages):
            indices = acc.places(decompress(ids, np.int64))
            acc._add(
                indices, decompress(partials, np.float64).reshape(len(indices), -1)
            )
        return acc

    def _extend(self, ids: np.ndarray) -> None:
        if len(ids):
            self.ids = self.ids.append(pd.Index(ids))
            self.values = np.pad(self.values, [(0, len(ids)), (0, 0)])

    def _add(self, indices: np.ndarray, partials: np.ndarray) -> None:
        sums = self.values.take(indices, axis=0)
        shifts = np.maximum(sums[:, :1], partials[:, :1])
        if shifts.any():
            sums = np.ldexp(sums, (sums[:, :1] - shifts).astype(int) * self._powers)
            partials = np.ldexp(
                partials, (partials[:, :1] - shifts).astype(int) * self._powers
            )
        sums += partials
        sums[:, :1] = shifts
        self.values[indices] = sums

    def add_runs(self, runs: "_Runs", factors: _Vectors) -> None:
        """Accumulate the equations of ``runs``. Each id must have one route, to its owning block."""
        is_new = self.ids.get_indexer(runs.route_ids) < 0
        self._extend(runs.route_ids[is_new])
        self.homes = np.append(self.homes, runs.route_blocks[is_new])
        indices = self.places(runs.ids)
        for matrices in runs.equations(factors):
            batch_idx, indices = np.split(indices, [len(matrices)])
            self._add(
                batch_idx,
                matrices.reshape(len(batch_idx), -1).take(self._cells, axis=1),
            )

    def send_home(self, sender: int) -> Iterator[dict]:
        return self.send("equations", sender, self.ids.to_numpy(), self.homes)

    def matrices(self) -> np.ndarray:
        flattened = np.empty((len(self.ids), self._width**2))
        flattened[:, self._mirrored] = self.values[:, 1:]
        flattened[:, self._cells] = self.values
        return flattened.reshape(-1, self._width, self._width)


class _Runs(NamedTuple):
    """Ratings grouped into one contiguous run per id, with a routing table for each id's result.

    ``others`` holds each rating's id on the opposite side. ``copies`` is empty if all weights are 1.
    """

    ids: np.ndarray
    sizes: np.ndarray
    others: np.ndarray
    ratings: np.ndarray
    copies: np.ndarray
    route_ids: np.ndarray
    route_blocks: np.ndarray

    @classmethod
    def of(
        cls,
        ratings: pa.Table,
        key: str,
        other_key: str,
        dest: str,
        is_routed: pc.Expression,
    ) -> Self:
        keys = ratings[key].combine_chunks().dictionary_encode()
        sizes = np.bincount(keys.indices)
        copies = ratings["copies"].to_numpy()
        by_size = np.argsort(sizes, stable=True)
        order = np.argsort(np.argsort(by_size).astype(np.int32)[keys.indices])
        routes = (
            ratings.filter(is_routed)
            .group_by([key, dest], use_threads=False)
            .aggregate([])
        )
        return cls(
            ids=keys.dictionary.to_numpy()[by_size],
            sizes=sizes[by_size],
            others=ratings[other_key].to_numpy()[order],
            ratings=ratings["rating"].to_numpy()[order],
            copies=copies[order] if (copies > 1).any() else copies[:0],
            route_ids=routes[key].to_numpy(),
            route_blocks=routes[dest].to_numpy(),
        )

    def to_rows(self, block: int, content: str) -> Iterator[dict]:
        """Serialize to rows without splitting runs, so the rows can be reassembled in any order."""
        id_idx = _run_offsets(self._offsets[:-1] // VALUES_PER_ROW)
        rating_idx = self._offsets[id_idx]
        copy_idx = np.minimum(rating_idx, len(self.copies))
        route_idx = np.linspace(0, len(self.route_ids), len(id_idx), dtype=int)
        offsets = id_idx, id_idx, rating_idx, rating_idx, copy_idx, route_idx, route_idx
        for ranges in zip(*map(pairwise, offsets)):
            yield _row(
                block,
                content,
                block,
                (array[a:b] for array, (a, b) in zip(self, ranges)),
            )

    @classmethod
    def from_rows(cls, rows: list[dict]) -> Self:
        dtypes = enumerate(
            [np.int64, np.int64, np.int64, np.float64, np.int64, np.int64, np.int32]
        )
        return cls(
            *(unpack((row["arrays"][i] for row in rows), dtype) for i, dtype in dtypes)
        )

    @property
    def _offsets(self) -> np.ndarray:
        return np.cumulative_sum(self.sizes, include_initial=True)

    def equations(self, factors: _Vectors) -> Iterator[np.ndarray]:
        """Yield batches of per-id matrices [X r]'[X r], with the rating count in place of r'r.

        X holds the opposite side's factors and r the ratings, both scaled. The first entry of the
        last row stores the scaling exponent of X. Adjacent runs of equal size share one batched
        matrix product.
        """
        offsets = self._offsets
        factor_indices = factors.places(self.others)
        for begin, end in pairwise(
            _run_offsets(self.sizes, offsets[:-1] // RATINGS_PER_STEP)
        ):
            span = slice(offsets[begin], offsets[end])
            counts = self.sizes[begin:end]
            design = factors.values.take(factor_indices[span], axis=0)
            shifts = 0
            if max(design.max(), -design.min()) >= 2.0**FACTOR_BITS:
                max_abs = abs(design).reshape(end - begin, -1).max(axis=1)
                shifts = np.maximum(np.frexp(max_abs)[1] - FACTOR_BITS, 0)
                design = np.ldexp(design, -np.repeat(shifts, counts)[:, None])
            design = np.column_stack([design, self.ratings[span] * 2.0**-RATING_SHIFT])
            if len(self.copies):
                design *= np.sqrt(self.copies[span])[:, None]
                counts = self.copies[span].reshape(end - begin, -1).sum(axis=1)
            design = design.reshape(end - begin, -1, design.shape[1])
            matrices = design.mT @ design
            matrices[:, -1, 0], matrices[:, -1, -1] = shifts, counts
            yield matrices


def _solve_normal_equations(
    matrices: np.ndarray, fit: FitSettings
) -> tuple[np.ndarray, np.ndarray]:
    gram = matrices[:, :-1, :-1]
    rhs = matrices[:, :-1, -1:]
    counts = matrices[:, -1, -1]
    shifts = matrices[:, -1, 0].astype(int)
    penalties = np.ldexp(fit.penalty * counts, -2 * shifts)
    ridge = np.maximum(penalties, MIN_RELATIVE_PENALTY * np.linalg.trace(gram))
    gram[:, range(fit.rank), range(fit.rank)] += ridge[:, None]
    scaled = np.linalg.solve(gram, rhs)[:, :, 0]
    if not np.isfinite(scaled).all():
        raise ValueError("ratings must be finite")
    with np.errstate(over="ignore"):
        factors = np.ldexp(scaled, RATING_SHIFT - shifts[:, None])
    return factors.clip(np.finfo(float).min, np.finfo(float).max), counts.astype(
        np.int64
    )


def _init_vectors(runs: _Runs, fit: FitSettings) -> _Vectors:
    ids = np.unique(runs.others)
    return _Vectors(ids, fit.start_factors(ids))


def _iter_blocks(
    lane: Iterator[pa.RecordBatch], fit: FitSettings
) -> Iterator[tuple[int, list[dict], _Vectors | None]]:
    """Yield the lane id, rows and partner factors for each block. Factor rows must come first."""
    rows = (row for batch in lane for row in batch.to_pylist())
    partner_factors = None
    for block, group in groupby(
        rows, lambda r: None if r["content"] == "factors" else r["block"]
    ):
        if block is None:
            # Grow the buffers in place to avoid holding two copies of the factors in memory.
            ids, values = bytearray(), bytearray()
            for message_ids, vectors in map(itemgetter("arrays"), group):
                ids += decompress(message_ids, np.int64).data
                values += decompress(vectors, np.float64).data
            factors = np.frombuffer(values).reshape(-1, fit.rank)
            partner_factors = _Vectors(np.frombuffer(ids, np.int64), factors)
        else:
            yield block % fit.n_lanes, list(group), partner_factors


def _solve_block(
    rows: list[dict], partner_factors: _Vectors | None, fit: FitSettings
) -> tuple[_Runs, _Vectors, np.ndarray]:
    """Return a block's runs, plus solved factors and rating counts for all its owners, hot or not.

    ``partner_factors`` is None in the first half-step and for lanes with no non-hot owners.
    """
    runs = _Runs.from_rows(_filter_by_content("owners", rows))
    hot_acc = _EquationAccumulator.of_parcels(
        _filter_by_content("equations", rows), fit.rank
    )
    equations = runs.equations(partner_factors or _init_vectors(runs, fit))
    solutions = [_solve_normal_equations(matrices, fit) for matrices in equations]
    factors, counts = map(
        np.concat, zip(*solutions, _solve_normal_equations(hot_acc.matrices(), fit))
    )
    return runs, _Vectors(np.concat([runs.ids, hot_acc.ids]), factors), counts


def build_block(block_id: int, packed: list[bytes], fit: FitSettings) -> pa.Table:
    """Group a block's ratings by non-hot owner, and also by partner where the partner is hot."""
    records = unpack(packed, RATING_RECORD)
    is_hot = pc.field("partner_is_hot")
    columns = {name: records[name] for name in RATING_RECORD.names}
    ratings = pa.table(columns | {"lane": records["partner_home"] % fit.n_lanes})
    owner_runs = _Runs.of(
        ratings.filter(~pc.field("owner_is_hot")), "owner", "partner", "lane", ~is_hot
    )
    hot_runs = _Runs.of(
        ratings.filter(is_hot), "partner", "owner", "partner_home", is_hot
    )
    rows = [
        *owner_runs.to_rows(block_id, "owners"),
        *hot_runs.to_rows(block_id, "hot partners"),
    ]
    return pa.Table.from_batches(_to_record_batches(rows))


def start(lane: Iterator[pa.RecordBatch], fit: FitSettings) -> Iterator[pa.RecordBatch]:
    """Yield the initial messages. Factors are omitted because receivers initialize them locally."""
    lane_id, acc = 0, _EquationAccumulator(fit.rank)
    for lane_id, rows, _ in _iter_blocks(lane, fit):
        hot_runs = _Runs.from_rows(_filter_by_content("hot partners", rows))
        acc.add_runs(hot_runs, _init_vectors(hot_runs, fit))
    yield from _to_record_batches(acc.send_home(lane_id))


def advance(
    lane: Iterator[pa.RecordBatch], fit: FitSettings
) -> Iterator[pa.RecordBatch]:
    """Solve for a lane's owner factors and yield the messages for the other side's half-step."""
    lane_id, acc = 0, _EquationAccumulator(fit.rank)
    for lane_id, rows, partner_factors in _iter_blocks(lane, fit):
        owner_runs, factors, _ = _solve_block(rows, partner_factors, fit)
        acc.add_runs(_Runs.from_rows(_filter_by_content("hot partners", rows)), factors)

        # Route each hot owner's factors back to the lanes that sent its partial equations.
        owners = [owner_runs.route_ids]
        lanes = [owner_runs.route_blocks]
        for message in _filter_by_content("equations", rows):
            owners.append(decompress(message["arrays"][0], np.int64))
            lanes.append(np.full(len(owners[-1]), message["sender"], np.int32))
        yield from _to_record_batches(
            factors.send("factors", lane_id, np.concat(owners), np.concat(lanes))
        )
    yield from _to_record_batches(acc.send_home(lane_id))


def finish(
    lane: Iterator[pa.RecordBatch], fit: FitSettings
) -> Iterator[pa.RecordBatch]:
    """Solve for a lane's owner factors and yield batches with one row per owner."""
    for _, rows, partner_factors in _iter_blocks(lane, fit):
        _, factors, counts = _solve_block(rows, partner_factors, fit)
        ids = factors.ids.to_numpy()
        vectors = matrix_to_lists(factors.values)
        yield pa.record_batch(
            {"entity_id": ids, "n_ratings": counts, "factors": vectors}
        )


def build_equation_messages(
    ratings: pa.RecordBatch, fit: FitSettings
) -> Iterator[pa.RecordBatch]:
    """Build partial normal equations per ``owner`` from ``rating`` and ``item_factors``.

    Each message is routed to the owner's block, given by the ``home`` column.
    """
    owners = ratings["owner"].to_numpy()
    order = np.argsort(owners)
    ids, first_indices, sizes = np.unique(owners, return_index=True, return_counts=True)
    block_ids = ratings["home"].to_numpy()[first_indices]
    runs = _Runs(
        ids,
        sizes,
        order,
        ratings["rating"].to_numpy()[order],
        sizes[:0],
        ids,
        block_ids,
    )
    acc = _EquationAccumulator(fit.rank)
    acc.add_runs(
        runs, _Vectors(np.arange(len(order)), to_matrix(ratings["item_factors"]))
    )
    return _to_record_batches(acc.send_home(0))
