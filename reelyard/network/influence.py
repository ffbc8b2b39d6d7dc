"""Person centrality (PageRank) in the collaboration network.

Divided by each person's credit count, the random walk's stationary distribution solves a symmetric
linear system. Conjugate gradient solves it in about a third of the iterations that power iteration
needs. The solver state has one row per block of people, holding packed arrays of doubles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.network.blocks import (
    CreditBlocks,
    arrow_layout,
    repartition_by_block,
    credit_blocks,
)
from reelyard.operators.solvers import ConvergenceStats
from reelyard.plans.credits import mentions
from reelyard.storage.scratch import Scratch, store

MAX_STEPS = 1000

MESSAGE_SCHEMA = "block int, peer int, numbers binary, curvature double"
STATE_SCHEMA = (
    "block int, credits binary, value binary, residual binary, direction binary, energy double, "
    "largest_residual double, largest_residual_per_diagonal double, smallest_value double"
)


def crew_influence(
    crew: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute each person's PageRank, scaled to mean 1, with relative error at most `tolerance`.

    With probability `damping` the random walk moves to one of the person's titles and then to one
    of that title's people; otherwise it teleports to a random person.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    teleport_prob = 1 - damping

    def has_converged(state: Scratch) -> bool:
        if not state.figures["energy"]:
            return True
        # Either bound guarantees the tolerance for everyone. The second suits high-degree people.
        stats = ConvergenceStats(*map(state.figures.get, ConvergenceStats._fields))
        error_per_credit = stats.largest_residual_per_diagonal / teleport_prob
        return stats.largest_residual <= tolerance * teleport_prob or (
            error_per_credit <= tolerance * (stats.smallest_value - error_per_credit)
        )

    with credit_blocks(mentions(crew)) as blocks:
        state, prev_energy = _store_state(_start(blocks, teleport_prob)), float("inf")
        for _ in range(MAX_STEPS):
            if has_converged(state):
                return _unpack_person_scores(blocks, state.rows)
            prev_state, energy = state, state.figures["energy"]
            state = _store_state(
                _conjugate_gradient_step(
                    blocks, state.rows, damping, energy, energy / prev_energy
                )
            )
            prev_energy = energy
            prev_state.discard()
    raise RuntimeError(f"the system was not solved within {MAX_STEPS} steps")


def _store_state(state_df: DataFrame) -> Scratch:
    return store(
        state_df,
        energy=F.sum("energy"),
        largest_residual=F.max("largest_residual"),
        largest_residual_per_diagonal=F.max("largest_residual_per_diagonal"),
        smallest_value=F.min("smallest_value"),
    )


def _make_state_packer():
    """Return a closure that builds a block's state row and can be pickled by value for tasks."""
    arrow_schema = arrow_layout(STATE_SCHEMA)

    def pack_state(block, credit_counts, solution, residual, direction):
        scaled_residual = residual / credit_counts
        buffers = (
            vector.tobytes()
            for vector in (credit_counts, solution, residual, direction)
        )
        stats = (
            (residual * scaled_residual).sum(),
            abs(residual).max(),
            abs(scaled_residual).max(),
            solution.min(),
        )
        return pa.table(
            [[field] for field in (block, *buffers, *stats)], schema=arrow_schema
        )

    return pack_state


def _start(blocks: CreditBlocks, teleport_prob: float) -> DataFrame:
    pack_state = _make_state_packer()

    def init_block_state(key, table):
        credit_counts = np.frombuffer(table["credits"][0].as_buffer(), np.int32)
        zeros = np.zeros(len(credit_counts))
        return pack_state(
            key[0].as_py(), credit_counts, zeros, zeros + teleport_prob, zeros
        )

    people_df = repartition_by_block(
        blocks.people.select("block", "credits"), blocks.count
    )
    return people_df.groupBy("block").applyInArrow(init_block_state, STATE_SCHEMA)


def _conjugate_gradient_step(
    blocks: CreditBlocks,
    state_df: DataFrame,
    damping: float,
    energy: float,
    beta: float,
) -> DataFrame:
    """Send the next search direction to the title blocks and update the state from the replies."""
    pack_state = _make_state_packer()
    message_schema = arrow_layout(MESSAGE_SCHEMA)

    def unpack_state(state_table):
        (row,) = state_table.to_pylist()
        credit_counts = np.frombuffer(row["credits"], np.int32)
        residual = np.frombuffer(row["residual"])
        direction = residual / credit_counts + beta * np.frombuffer(row["direction"])
        routes = {
            route["peer"]: np.frombuffer(route["slots"], np.int32)
            for route in row["routes"]
        }
        return routes, credit_counts, np.frombuffer(row["value"]), residual, direction

    def scatter_direction(key, state_table):
        routes, *_, direction = unpack_state(state_table)
        messages = [
            {
                "block": peer,
                "peer": key[0].as_py(),
                "numbers": direction[slots].tobytes(),
            }
            for peer, slots in routes.items()
        ]
        return pa.Table.from_pylist(messages, message_schema)

    def update_state(key, state_table, replies):
        if not len(state_table):
            return empty_state
        routes, credit_counts, solution, residual, direction = unpack_state(state_table)
        matvec = np.zeros(len(credit_counts))
        curvature = 0.0
        for reply in replies.sort_by("peer").to_pylist():
            curvature += reply["curvature"]
            if reply["numbers"]:
                matvec[routes[reply["peer"]]] += np.frombuffer(reply["numbers"])
        step_size = energy / curvature
        updated_vectors = (
            solution + step_size * direction,
            residual - step_size * matvec,
        )
        return pack_state(key[0].as_py(), credit_counts, *updated_vectors, direction)

    empty_state = arrow_layout(STATE_SCHEMA).empty_table()
    vectors_df = state_df.select("block", "credits", "value", "residual", "direction")
    people_df = blocks.routes.join(
        repartition_by_block(vectors_df, blocks.count).hint("merge"), "block"
    )
    messages_df = repartition_by_block(
        people_df.groupBy("block").applyInArrow(scatter_direction, MESSAGE_SCHEMA),
        blocks.count,
    )
    replies_df = repartition_by_block(
        _multiply_tiles(blocks, messages_df, damping), blocks.count
    )
    return (
        people_df.groupBy("block")
        .cogroup(replies_df.groupBy("block"))
        .applyInArrow(update_state, STATE_SCHEMA)
    )


def _multiply_tiles(
    blocks: CreditBlocks, messages_df: DataFrame, damping: float
) -> DataFrame:
    """Compute each tile's partial matrix-vector product with the direction in `messages_df`.

    Every block of people also receives all partial curvatures, so it computes the step size locally.
    """
    num_blocks = blocks.count
    num_shared = blocks.shared_titles
    message_schema = arrow_layout(MESSAGE_SCHEMA)

    def aggregate_by_title(tiles, messages):
        directions = {
            row["peer"]: np.frombuffer(row["numbers"]) for row in messages.to_pylist()
        }
        credits_by_peer = {}
        for tile in tiles.sort_by("peer").to_pylist():
            person_idx, title_idx = (
                np.frombuffer(tile[name], np.int32) for name in ("person", "title")
            )
            credits_by_peer[tile["peer"]] = (
                person_idx,
                title_idx,
                directions[tile["peer"]][person_idx],
            )
        _, all_title_idx, values = map(np.concatenate, zip(*credits_by_peer.values()))
        return (
            credits_by_peer,
            np.bincount(all_title_idx, values, num_shared),
            np.bincount(all_title_idx, None, num_shared),
        )

    def sum_shared_titles(tiles, messages):
        _, sums, team_sizes = aggregate_by_title(tiles, messages)
        return pa.table(
            {
                "title": range(num_shared),
                "total": sums[:num_shared],
                "crowd": team_sizes[:num_shared],
            }
        )

    def compute_partial_products(key, tiles, messages):
        credits_by_peer, sums, team_sizes = aggregate_by_title(tiles, messages)
        means = np.concatenate(
            [shared_means, sums[num_shared:] / team_sizes[num_shared:]]
        )
        partial_products = [None] * num_blocks
        curvature = 0.0
        for peer, (person_idx, title_idx, direction) in credits_by_peer.items():
            contributions = direction - damping * means[title_idx]
            partial_products[peer] = np.bincount(person_idx, contributions).tobytes()
            curvature += (direction * contributions).sum()
        columns = [
            list(range(num_blocks)),
            [key[0].as_py()] * num_blocks,
            partial_products,
            [curvature] * num_blocks,
        ]
        return pa.table(columns, schema=message_schema)

    cogrouped, shared_means = (
        blocks.tiles.groupBy("block").cogroup(messages_df.groupBy("block")),
        [],
    )
    if num_shared:
        partial_sums_df = cogrouped.applyInArrow(
            sum_shared_titles, "title bigint, total double, crowd bigint"
        )
        means_df = partial_sums_df.groupBy("title").agg(F.sum("total") / F.sum("crowd"))
        shared_means = [mean for _, mean in sorted(means_df.collect())]
    return cogrouped.applyInArrow(compute_partial_products, MESSAGE_SCHEMA)


def _unpack_person_scores(blocks: CreditBlocks, state_df: DataFrame) -> DataFrame:
    def unpack_scores(people, solution):
        credit_counts = np.frombuffer(
            people["credits"][0].as_buffer(), np.int32
        ).astype(np.int64)
        influence = np.frombuffer(solution["value"][0].as_buffer()) * credit_counts
        ids = people["nconst"][0].values
        return pa.table(
            {"nconst": ids, "title_count": credit_counts, "influence": influence}
        )

    people_by_block, solution_by_block = (
        repartition_by_block(df, blocks.count).groupBy("block")
        for df in (blocks.people, state_df.select("block", "value"))
    )
    schema = "nconst string, title_count bigint, influence double"
    return people_by_block.cogroup(solution_by_block).applyInArrow(
        unpack_scores, schema
    )
