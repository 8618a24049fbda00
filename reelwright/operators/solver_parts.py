"""Executor-side functions for :mod:`reelwright.operators.solver`.

Vectors are serialized as raw array bytes. Nodes and groups are indexed in sorted order, so a lost partition
stays consistent with the others when it is recomputed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel shard id that marks a message as the block's own state.
STATE = -1


def _concat_buffers(column: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(cell.as_buffer() for cell in column), dtype)


def _split_to_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.array(
        [chunk.tobytes() for chunk in np.split(values, starts)[1:]], pa.binary()
    )


def _dictionary_encode(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    keys = pc.unique(column).sort()
    return keys, pc.index_in(column, keys).to_numpy()


def pack_shard(links: pa.Table, spread_groups: int) -> pa.Table:
    """Pack a shard into one row per block: node ``keys``, diagonal coupling terms (``own_pulls``) and links.

    Each weight is scaled by the square root of its group's absolute coupling, whose sign is stored in the
    lowest bit of the group index. Skewed groups, which are spread across all shards, take the first indices.
    """
    keys, nodes = _dictionary_encode(links["node"])
    blocks = np.empty(len(keys), np.int32)
    blocks[nodes] = links["block"].to_numpy()
    block_order = np.argsort(blocks, kind="stable")
    spread_no = links["spread_no"].to_numpy()
    couplings = links["coupling"].to_numpy()
    groups = np.where(
        spread_no > 0,
        spread_no - 1,
        _dictionary_encode(links["group"])[1] + spread_groups,
    ) * 2 + (couplings < 0)
    pairs, pair_indices = np.unique(
        np.argsort(block_order)[nodes] << 32 | groups, return_inverse=True
    )
    weights = np.bincount(
        pair_indices, links["weight"].to_numpy() * np.sqrt(np.abs(couplings))
    )
    nodes = (pairs >> 32).astype(np.int32)
    groups = (pairs & 0xFFFFFFFF).astype(np.int32)
    block_ids, node_offsets = np.unique(blocks[block_order], return_index=True)
    link_offsets = np.searchsorted(nodes, node_offsets)
    return pa.table(
        {
            "shard": pa.repeat(links["shard"][0], len(block_ids)),
            "block": block_ids,
            "keys": pa.ListArray.from_arrays(
                np.append(node_offsets, len(keys)), keys.take(block_order)
            ),
            "own_pulls": _split_to_binary(
                np.bincount(nodes, weights**2 * (1 - 2 * (groups & 1))), node_offsets
            ),
            "nodes": _split_to_binary(nodes, link_offsets),
            "groups": _split_to_binary(groups, link_offsets),
            "weights": _split_to_binary(weights, link_offsets),
        }
    )


def pack_block(key: tuple[pa.Scalar], equations: pa.Table, cells: pa.Table) -> pa.Table:
    """Pack a block into one row: node ``keys``, constants (``given``), initial state and per-shard ``routes``.

    Routes are the indices of the nodes each shard needs. A node with no equation gets the index past the end.
    """
    equations, cells = equations.sort_by("node"), cells.sort_by("shard")
    keys = equations["node"].combine_chunks()
    shard_keys = cells["keys"].combine_chunks()
    routes = pc.index_in(shard_keys.flatten(), keys).fill_null(len(keys)).to_numpy()
    lengths = shard_keys.value_lengths().to_numpy()
    diagonal, target, tolerance = (
        equations[name].to_numpy() for name in ("diagonal", "target", "tolerance")
    )
    pivot = (
        diagonal
        - np.bincount(routes, _concat_buffers(cells["own_pulls"]), len(keys) + 1)[:-1]
    )
    zeros = np.zeros(len(keys))
    vectors = {
        "given": np.stack([diagonal, pivot, tolerance]),
        "start": np.stack([zeros, target, zeros, zeros, zeros]),
        "routes": routes,
        "route_starts": np.cumsum(lengths, dtype=np.int64) - lengths,
        "shards": cells["shard"].to_numpy(),
    }
    packed = {name: [vector.tobytes()] for name, vector in vectors.items()}
    return pa.table(
        {
            "block": pa.repeat(key[0], 1),
            "keys": pa.ListArray.from_arrays([0, len(keys)], keys),
            **packed,
        }
    )


def _advance_state(
    state: pa.Table, pivot: np.ndarray, step: float, momentum: float
) -> list[np.ndarray]:
    solution, residual, direction, direction_matvec, matvec = np.split(
        _concat_buffers(state["data"]), 5
    )
    direction = residual / pivot + momentum * direction
    direction_matvec = matvec + momentum * direction_matvec
    return [
        solution + step * direction,
        residual - step * direction_matvec,
        direction,
        direction_matvec,
    ]


def send_entries(
    block: pa.Table, state: pa.Table, step: float, momentum: float
) -> pa.Table:
    """Return the entries each shard needs of the updated preconditioned residual, ``residual / pivot``."""
    _, pivot, _ = np.split(_concat_buffers(block["given"]), 3)
    _, residual, _, _ = _advance_state(state, pivot, step, momentum)
    entries = np.append(residual / pivot, 0)[_concat_buffers(block["routes"], np.int32)]
    shards = _concat_buffers(block["shards"], np.int32)
    data = _split_to_binary(entries, _concat_buffers(block["route_starts"], np.int64))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(shards)),
            "shard": shards,
            "data": data,
        }
    )


def _links_and_totals(
    cells: pa.Table, entries: pa.Table, min_length: int
) -> tuple[np.ndarray, ...]:
    nodes = _concat_buffers(cells["nodes"], np.int32)
    groups = _concat_buffers(cells["groups"], np.int32)
    weights = _concat_buffers(cells["weights"])
    vector = _concat_buffers(entries.sort_by("block")["data"])
    totals = np.bincount(groups, weights * vector[nodes], min_length)
    totals[1::2] *= -1
    return nodes, groups, weights, totals


def partial_totals(cells: pa.Table, entries: pa.Table, spread_groups: int) -> pa.Table:
    """Return this shard's partial ``total`` for each skewed group, keyed by group index (``number``)."""
    *_, totals = _links_and_totals(cells, entries, 2 * spread_groups)
    return pa.table(
        {"number": np.arange(2 * spread_groups), "total": totals[: 2 * spread_groups]}
    )


def send_partial_products(
    cells: pa.Table, entries: pa.Table, spread_totals: list[float]
) -> pa.Table:
    """Return this shard's coupling terms of the matrix-vector product, aligned with each block's entries."""
    entries = entries.sort_by("block")
    nodes, groups, weights, totals = _links_and_totals(
        cells, entries, len(spread_totals)
    )
    totals[: len(spread_totals)] = spread_totals
    partial_products = np.bincount(nodes, weights * totals[groups])
    lengths = pc.binary_length(entries["data"]).to_numpy() // partial_products.itemsize
    return entries.drop_columns("data").append_column(
        "data", _split_to_binary(partial_products, np.cumsum(lengths) - lengths)
    )


def next_state(
    block: pa.Table, received: pa.Table, step: float, momentum: float
) -> pa.Table:
    """Compute a block's next state and iteration metrics from its previous state and the partial products."""
    received = received.sort_by("shard")
    diagonal, pivot, tolerance = np.split(_concat_buffers(block["given"]), 3)
    solution, residual, *directions = _advance_state(
        received[:1], pivot, step, momentum
    )
    coupling_term = np.bincount(
        _concat_buffers(block["routes"], np.int32),
        _concat_buffers(received[1:]["data"]),
        len(pivot) + 1,
    )[:-1]
    matvec = diagonal * residual / pivot - coupling_term
    return pa.table(
        {
            "block": block["block"],
            "data": [np.stack([solution, residual, *directions, matvec]).tobytes()],
            "energy": [np.sum(residual * residual / pivot)],
            "curvature": [np.sum(matvec * residual / pivot)],
            "unsettled": [np.sum(~(np.abs(residual) <= tolerance))],
        }
    )


def unpack_values(block: pa.Table, state: pa.Table) -> pa.Table:
    """Unpack a block's solution into one row per ``node`` with its ``value``."""
    return pa.table(
        {
            "node": pc.list_flatten(block["keys"]),
            "value": np.split(_concat_buffers(state["data"]), 5)[0],
        }
    )
