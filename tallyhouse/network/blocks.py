"""Block-partitioned graphs for iterative message-passing algorithms.

Nodes are hash-partitioned into blocks. Each block's incoming edges are shuffled once and cached.
An iteration shuffles only node values, once per block that contains a neighbour of the node.
Values are packed in an order known to both blocks, so no keys need to be sent. A task holds one
block in memory at a time, and the number of blocks scales with the edge count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.scratch import ScratchDir
from tallyhouse.operators.shipping import ship_package

Arrays = dict[str, np.ndarray]
# A block's received messages, keyed by kind and then by peer, in peer order.
_Inbox = dict[str, dict[int, Arrays]]

_FEWEST_EDGES, _MOST_EDGES = 2**17, 2**22
_PARCELS = pa.schema(
    {
        "block": pa.int32(),
        "peer": pa.int32(),
        "kind": pa.string(),
        "arrays": pa.map_(pa.string(), pa.binary()),
        "measure": pa.float64(),
    }
)


class IncomingEdges(NamedTuple):
    """A block's incoming edges, sorted by target.

    `target` indexes the block's state. `source` indexes `heard`, the values received from the
    source nodes. `loops` holds the indices of self-loops.
    """

    target: np.ndarray
    source: np.ndarray
    weight: np.ndarray
    loops: np.ndarray
    heard: Arrays


class KeyedSum(NamedTuple):
    """A grouped sum: sum the integer `of` per `by`, then look up each node's `at` as `name`."""

    name: str
    of: str
    by: str
    at: str


class _Message(NamedTuple):
    block: int
    peer: int
    kind: str
    arrays: Arrays
    measure: float | None = None


class BlockGraph:
    """A graph with edges partitioned and cached across iterations. Use as a context manager.

    `edges` must have non-null source, target and integer weight columns, plus the `group_cols`
    that identify independent graphs. A state is a DataFrame with one row of arrays per block.
    `nodes` is the initial state and contains only the `node` array.
    """

    def __init__(
        self, edges: DataFrame, scratch: ScratchDir, group_cols: Sequence[str] = ()
    ) -> None:
        spark = edges.sparkSession
        ship_package(spark)
        self._scratch = scratch
        self._within = list(group_cols)
        sizes = edges.groupBy(*group_cols).count()
        graphs = sorted(sizes.collect(), key=lambda graph: -graph["count"])
        edge_count = sum(graph["count"] for graph in graphs)
        block_size = _block_size(edge_count, spark.sparkContext.defaultParallelism)
        self._peers: list[range] = []
        block_ranges, tasks = [], 0.0
        for *key, size in graphs:
            full_blocks = round(size / block_size)
            first_block = len(self._peers)
            block_count = max(full_blocks, 1)
            self._peers += [range(first_block, first_block + block_count)] * block_count
            block_ranges.append((*key, first_block, block_count))
            # Blocks of small graphs come last and share tasks.
            tasks += full_blocks or size / block_size
        self.tasks = max(round(tasks), 1)
        fields = [*map(" ".join, sizes.dtypes[:-1]), "_first int", "_count int"]
        self._graphs = broadcast(
            create_literal_df(spark, block_ranges, ", ".join(fields))
        )

        edge_rows = edges.select(
            *group_cols, col("source").cast("long"), "target", "weight"
        )
        indexed = scratch.store(self._from_rows(_index_edges, edge_rows, "target"))
        routed = scratch.store(
            self._step(_build_routing_table, indexed.where("kind <> 'edges'"))
        )
        self.nodes = routed.where("kind = 'state'")
        self._edges = self._dealt(indexed.where("kind = 'edges'")).persist()
        self._routes = self._dealt(routed.where("kind = 'route'")).persist()

    def __enter__(self) -> BlockGraph:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._edges.unpersist()
        self._routes.unpersist()

    def advance(
        self,
        state: DataFrame,
        send: Callable[[Arrays], Arrays],
        update: Callable[[Arrays, IncomingEdges], tuple[Arrays, float]],
        total: KeyedSum | None = None,
    ) -> tuple[DataFrame, float]:
        """Run one iteration: compute `total`, `send` values along edges and `update` the state.

        Return the materialized new state and the sum of the per-block metrics from `update`.
        """
        if total:
            partial_sums = self._step(partial(_send_partial_sums, total), state)
            state = state.union(self._step(_merge_partial_sums, partial_sums))
        messages = self._step(partial(_send, send, total), state, self._routes)
        updated = self._step(partial(_receive, update), messages, self._edges)
        new_state, metric = self._scratch.store_measured(updated, F.sum("measure"))
        return new_state, metric or 0

    def state_of(self, rows: DataFrame) -> DataFrame:
        """Build a state from `rows`, which must have exactly one numeric row per `node`."""
        return self._scratch.store(self._from_rows(_build_state, rows, "node"))

    def rows_of(self, state: DataFrame, **types: str) -> DataFrame:
        """Explode the named `state` arrays into columns of `types`, after the grouping columns."""
        peers = self._peers

        def explode_state(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for message in _opened(batches):
                columns = {name: message.arrays[name] for name in types}
                first_block = np.full(
                    max(map(len, columns.values())), peers[message.block][0], np.int32
                )
                yield from pa.table(columns | {"_first": first_block}).to_batches(2**16)

        schema = ", ".join([*map(" ".join, types.items()), "_first int"])
        rows = state.mapInArrow(explode_state, schema)
        return rows.join(self._graphs, "_first").select(*self._within, *types)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.tasks, "block").sortWithinPartitions("block")

    def _from_rows(self, block_fn: Callable, rows: DataFrame, node: str) -> DataFrame:
        """Hash-partition `rows` on the `node` column and apply `block_fn` to each block."""
        peers = self._peers
        names = [name for name in rows.columns if name not in self._within]

        def process_block(table: pa.Table) -> pa.Table:
            block = table["block"][0].as_py()
            return _serialise_messages(
                block_fn(block, peers[block], {n: table[n].to_numpy() for n in names})
            )

        rows = rows.withColumn(node, col(node).cast("long"))
        with_block_id = rows.join(self._graphs, self._within or None).selectExpr(
            *names, f"int(_first + pmod(xxhash64({node}), _count)) AS block"
        )
        return (
            self._dealt(with_block_id)
            .groupBy("block")
            .applyInArrow(process_block, from_arrow_schema(_PARCELS))
        )

    def _step(
        self, block_fn: Callable, messages: DataFrame, cached: DataFrame | None = None
    ) -> DataFrame:
        """Shuffle `messages` by block, cogroup with any `cached` ones and apply `block_fn`."""
        peers = self._peers
        schema = from_arrow_schema(_PARCELS)

        def process_block(*tables: pa.Table) -> pa.Table:
            received = sorted(_opened(tables), key=lambda message: message.peer)
            block = received[0].block
            inbox = defaultdict(dict)
            for message in received:
                inbox[message.kind][message.peer] = message.arrays
            return _serialise_messages(block_fn(block, peers[block], inbox))

        def process_single_table(table: pa.Table) -> pa.Table:
            return process_block(table)

        # Re-alias the columns to avoid ambiguity when both sides are read from the same files.
        grouped = self._dealt(messages.toDF(*_PARCELS.names)).groupBy("block")
        if cached is None:
            return grouped.applyInArrow(process_single_table, schema)
        cogrouped = cached.groupBy("block").cogroup(grouped)
        return cogrouped.applyInArrow(
            lambda left, right: process_block(left, right), schema
        )


def make_sender(*names: str) -> Callable[[Arrays], Arrays]:
    """Return a `BlockGraph.advance` callback that sends the named state arrays unchanged."""
    return lambda state: {name: state[name] for name in names}


def xxhash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers, matching Spark SQL's `xxhash64`."""
    prime1 = 0x9E3779B185EBCA87
    prime2 = 0xC2B2AE3D27D4EB4F
    prime3 = 0x165667B19E3779F9
    prime4 = 0x85EBCA77C2B2AE63
    prime5 = 0x27D4EB2F165667C5
    seed = 42
    bits = values.view(np.uint64) * prime2
    bits = ((bits << 31 | bits >> 33) * prime1) ^ (prime5 + seed + values.itemsize)
    bits = (bits << 27 | bits >> 37) * prime1 + prime4
    bits = (bits ^ bits >> 33) * prime2
    bits = (bits ^ bits >> 29) * prime3
    return (bits ^ bits >> 32).view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(values[order], starts)


def _block_size(edges: int, cores: int) -> int:
    """Return the number of edges per block, chosen so that blocks fill whole task waves."""
    waves = max(ceil(edges / cores / _MOST_EDGES), 1)
    return max(ceil(edges / cores / waves), _FEWEST_EDGES)


def _partition_keys(keys: np.ndarray, peers: range) -> dict[int, np.ndarray]:
    """Hash-partition `keys` and return their indices by block, omitting empty blocks."""
    owners = (xxhash64(keys) % len(peers)).astype(np.min_scalar_type(len(peers)))
    partitions = np.split(
        np.argsort(owners, kind="stable"), np.cumsum(np.bincount(owners))
    )
    return {peer: indices for peer, indices in zip(peers, partitions) if len(indices)}


def _build_state(block: int, peers: range, columns: Arrays) -> Iterator[_Message]:
    order = np.argsort(columns["node"])
    yield _Message(block, block, "state", _take_arrays(columns, order))


def _index_edges(block: int, peers: range, edges: Arrays) -> Iterator[_Message]:
    """Request source nodes from their blocks and index them in the order their values arrive."""
    edges = _take_arrays(edges, np.argsort(edges["target"]))
    sources, codes = np.unique(edges["source"], return_inverse=True)
    requests = _partition_keys(sources, peers)
    arrival_index = np.empty(len(sources), np.int32)
    arrival_index[np.concatenate(list(requests.values()))] = np.arange(len(sources))
    starts = run_starts(edges["target"])
    packed = {
        "node": edges["target"][starts],
        "edges": np.diff(starts, append=len(codes)),
        "source": arrival_index[codes],
        "weight": edges["weight"].astype(np.min_scalar_type(edges["weight"].max())),
        "loops": np.flatnonzero(edges["source"] == edges["target"]),
    }
    yield _Message(block, block, "edges", packed)
    yield _Message(block, block, "targets", {"node": packed["node"]})
    for owner, indices in requests.items():
        yield _Message(owner, block, "wanted", {"node": sources[indices]})


def _build_routing_table(block: int, peers: range, inbox: _Inbox) -> Iterator[_Message]:
    nodes = np.sort(
        _concat_arrays([*inbox["targets"].values(), *inbox["wanted"].values()])["node"]
    )
    nodes = nodes[run_starts(nodes)]
    yield _Message(block, block, "state", {"node": nodes})
    for peer, request in inbox["wanted"].items():
        indices = np.searchsorted(nodes, request["node"]).astype(np.int32)
        yield _Message(block, peer, "route", {"places": indices})


def _send_partial_sums(
    total: KeyedSum, block: int, peers: range, inbox: _Inbox
) -> Iterator[_Message]:
    """Send this block's partial sums to each key's owner, using 0 for lookup-only keys."""
    state = inbox["state"][block]
    keys, sums = sum_by_key(
        np.concatenate([state[total.by], state[total.at]]),
        np.concatenate([state[total.of], np.zeros_like(state[total.of])]),
    )
    for owner, indices in _partition_keys(keys, peers).items():
        yield _Message(
            owner, block, "share", {"key": keys[indices], "sum": sums[indices]}
        )


def _merge_partial_sums(block: int, peers: range, inbox: _Inbox) -> Iterator[_Message]:
    partial_sums = _concat_arrays(inbox["share"].values())
    keys, sums = sum_by_key(partial_sums["key"], partial_sums["sum"])
    for peer, peer_sums in inbox["share"].items():
        yield _Message(
            peer, block, "total", {"sum": sums[np.searchsorted(keys, peer_sums["key"])]}
        )


def _send(
    send: Callable, total: KeyedSum | None, block: int, peers: range, inbox: _Inbox
) -> Iterator[_Message]:
    state = inbox["state"][block]
    if total:
        requested_keys = np.concatenate([state[total.at], state[total.by]])
        keys, codes = np.unique(requested_keys, return_inverse=True)
        sums = np.empty(len(keys), np.int64)
        for owner, indices in _partition_keys(keys, peers).items():
            sums[indices] = inbox["total"][owner]["sum"]
        state[total.name] = sums[codes[: len(state["node"])]]
    yield _Message(block, block, "state", state)
    values = send(state)
    for peer, route in inbox["route"].items():
        yield _Message(peer, block, "heard", _take_arrays(values, route["places"]))


def _receive(
    update: Callable, block: int, peers: range, inbox: _Inbox
) -> Iterator[_Message]:
    state = inbox["state"][block]
    edges = _concat_arrays(inbox["edges"].values())
    incoming = IncomingEdges(
        np.repeat(np.searchsorted(state["node"], edges["node"]), edges["edges"]),
        edges["source"],
        edges["weight"].astype(np.int64),
        edges["loops"],
        _concat_arrays(inbox["heard"].values()),
    )
    updated, metric = update(state, incoming)
    yield _Message(block, block, "state", updated, float(metric))


def _take_arrays(arrays: Arrays, places: np.ndarray) -> Arrays:
    return {name: values[places] for name, values in arrays.items()}


def _concat_arrays(parts: Iterable[Arrays]) -> Arrays:
    """Concatenate arrays by name. If `parts` is empty, every name maps to an empty array."""
    parts = list(parts) or [{}]
    concatenated = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    return defaultdict(partial(np.empty, 0, np.int64), concatenated)


def _serialise_messages(messages: Iterable[_Message]) -> pa.Table:
    """Encode each array as its type code plus byte-stream-split data, which compresses well."""

    def encode_array(values: np.ndarray) -> bytes:
        byte_planes = (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
        )
        return values.dtype.char.encode() + byte_planes.tobytes()

    records = [
        message._asdict()
        | {"arrays": [(name, encode_array(a)) for name, a in message.arrays.items()]}
        for message in messages
    ]
    return pa.Table.from_pylist(records, _PARCELS)


def _opened(tables: Iterable[pa.Table | pa.RecordBatch]) -> Iterator[_Message]:
    def decode_array(payload: bytes) -> np.ndarray:
        dtype = np.dtype(chr(payload[0]))
        byte_planes = np.split(np.frombuffer(payload, np.uint8)[1:], dtype.itemsize)
        return np.stack(byte_planes, axis=1).ravel().view(dtype)

    for table in tables:
        for record in table.to_pylist():
            arrays = {name: decode_array(payload) for name, payload in record["arrays"]}
            yield _Message(**record | {"arrays": arrays})
