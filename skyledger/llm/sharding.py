"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), in DataFrame operations.

Documents are first assigned round-robin. In each iteration, linked documents propose a move to the
shard that holds most of their neighbours, and quotas accept the highest-gain moves within shard
capacity. Unlinked documents skip propagation and fill the remaining capacity at the end.
"""

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from skyledger.operators.numbering import with_row_numbers
from skyledger.operators.skew import (
    find_skewed_keys,
    salted_join,
    get_shuffle_partitions,
    skew_aware_join,
)
from skyledger.storage.folders import discard, materialize, short_lived_scratch

_EDGES_PER_CHUNK = 1_000


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    details: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Assign documents to balanced shards, co-locating linked documents where possible.

    ``links`` has two columns of document ids; if omitted, documents with identical text are linked.
    Returns one row per input row with ``doc_id``, ``shard``, a zero-based ``slot`` within the shard
    and, if given, the value of the ``details`` expression. Shard sizes differ by at most one row,
    so a group larger than a shard is split. Propagation stops once two consecutive iterations
    reduce the edge cut by less than a ``tolerance`` fraction of the links. Output is deterministic.

    Null text is treated as empty, and texts are compared without truncation. Ids may be null or
    duplicated, and every row gets its own slot; a link to a duplicated id resolves to one of its
    rows. Links with a null or unknown endpoint are ignored, duplicate links count once, and ties
    are broken deterministically. Other columns are ignored, and empty input gives an empty result.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    digest = unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")
    detail_cols = [] if details is None else [details.alias("details")]
    with short_lived_scratch() as keep_result:
        hashed_docs = materialize(docs.select("doc_id", digest, *detail_cols))
        nodes = with_row_numbers(hashed_docs.orderBy("digest", "doc_id"), "node")
        edges = (
            _build_duplicate_edges(nodes)
            if links is None
            else _build_link_edges(nodes, links)
        )
        num_docs = hashed_docs.count()
        capacities = [
            (num_docs + num_shards - 1 - shard) // num_shards
            for shard in range(num_shards)
        ]
        assignments = _propagate_labels(materialize(edges), capacities, tolerance)
        return keep_result(_assign_slots(nodes.drop("digest"), assignments, capacities))


def _build_duplicate_edges(nodes: DataFrame) -> DataFrame:
    """Build a star graph per group of identical texts, keeping the edge count linear in its size.

    A group's node ids are consecutive, so its edges are generated in chunks without a join.
    """
    groups = nodes.groupBy("digest").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    start = explode(expr(f"sequence(hub + 1, last, {_EDGES_PER_CHUNK})")).alias("start")
    chunks = groups.where("hub < last").select("hub", "last", start)
    chunks = chunks.repartition(get_shuffle_partitions(nodes), "start")
    node = explode(
        expr(f"sequence(start, least(start + {_EDGES_PER_CHUNK} - 1, last))")
    )
    return _symmetrize_edges(chunks.withColumn("node", node), "node", "hub")


def _build_link_edges(nodes: DataFrame, links: DataFrame) -> DataFrame:
    node_lookup = materialize(nodes.groupBy("doc_id").agg(F.min("node")))
    links = skew_aware_join(
        links.toDF("a", "b"), node_lookup.toDF("a", "from_node"), ["a"]
    )
    links = skew_aware_join(materialize(links), node_lookup.toDF("b", "to_node"), ["b"])
    return _symmetrize_edges(links, "from_node", "to_node").distinct()


def _symmetrize_edges(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges_expr = (
        f"stack(2, {src_col}, {dst_col}, {dst_col}, {src_col}) AS (node, neighbour)"
    )
    return links.where(f"{src_col} <> {dst_col}").selectExpr(edges_expr)


def _propagate_labels(
    edges: DataFrame, capacities: list[int], tolerance: float
) -> DataFrame:
    """Return the ``shard`` of each linked ``node`` from the iteration with the fewest cut edges."""
    skewed_keys = find_skewed_keys(edges, ["neighbour"])
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    current = materialize(
        degrees.withColumn("shard", (col("node") % len(capacities)).cast("int"))
    )
    best, best_cuts = current, []
    for iteration in count():
        proposals = materialize(_propose_moves(edges, current, skewed_keys))
        totals = proposals.selectExpr(
            "sum(degree)", "sum(degree - at_home)", "count_if(gain > 0)"
        )
        num_edges, cut_size, num_moves = totals.first()
        if not best_cuts or cut_size < best_cuts[-1]:
            best = current
        best_cuts.append(min([cut_size, *best_cuts[-1:]]))
        if not num_moves or (
            iteration >= 2 and best_cuts[-3] - best_cuts[-1] <= tolerance * num_edges
        ):
            return best
        # Alternate leaders and non-leaders: neighbours moving simultaneously would just swap shards.
        candidates = proposals.where(
            (col("gain") > 0) & (col("leads") == bool(iteration % 2))
        )
        free_slots = [
            cap - size
            for cap, size in zip(
                capacities, _count_shard_sizes(current, len(capacities))
            )
        ]
        updated = current.join(
            _select_moves_within_quota(candidates, free_slots), "node", "left"
        )
        updated = materialize(
            updated.selectExpr("node", "degree", "coalesce(target, shard) AS shard")
        )
        discard(proposals, *([] if current is best else [current]))
        current = updated


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, skewed_keys: DataFrame | None
) -> DataFrame:
    """Find the ``target`` shard holding most of each node's neighbours, and the ``gain`` of moving.

    ``leads`` is true if the node outranks all its neighbours by degree, with lower ids winning ties.
    """
    neighbours = assignments.selectExpr(
        "node AS neighbour", "degree", "shard AS target"
    )
    priority = struct("degree", (-col("neighbour")).alias("precedence"))
    votes = salted_join(edges, neighbours, ["neighbour"], "inner", skewed_keys).groupBy(
        "node", "target"
    )
    votes = votes.agg(F.count("*").alias("votes"), F.max(priority).alias("rival"))
    votes_by_node = assignments.join(votes, "node").groupBy("node", "degree", "shard")
    proposals = votes_by_node.agg(
        max_by("target", struct("votes", xxhash64("node", "target"))).alias("target"),
        F.max("votes").alias("at_target"),
        F.sum(expr("if(target = shard, votes, 0)")).alias("at_home"),
        F.max("rival").alias("rival"),
    )
    is_leader = struct("degree", (-col("node")).alias("precedence")) > col("rival")
    return proposals.withColumns(
        {"gain": col("at_target") - col("at_home"), "leads": is_leader}
    )


def _select_moves_within_quota(
    candidates: DataFrame, free_slots: list[int]
) -> DataFrame:
    """Return the ``node`` and ``target`` of the moves that fit the quota for their shard pair.

    Opposing moves between two shards are swapped one for one. Excess moves share the target's free
    slots proportionally. The highest gains go first, then small groups, which can still be fully
    co-located.
    """
    sort_keys = ["shard", "target", desc("gain"), "rival.degree", "node"]
    ranked = with_row_numbers(
        candidates.orderBy(*sort_keys).select("node", "shard", "target"), "place"
    )
    flows = ranked.groupBy("shard", "target").agg(
        F.count("*").alias("wanted"), F.min("place").alias("first")
    )
    pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    num_swaps = F.sum("wanted").over(pair_window) - F.max("wanted").over(pair_window)
    excess = col("wanted") - col("swapped")
    target_window = Window.partitionBy("target")
    total_excess = F.sum(excess).over(target_window)
    granted_slots = least(lit(free_slots)[col("target")], total_excess).cast(
        "decimal(19)"
    )

    def prorate_slots(num_moves: Column) -> Column:
        return call_function(
            "div", granted_slots * num_moves, greatest(total_excess, lit(1))
        )

    cumulative_excess = F.sum(excess).over(target_window.orderBy("shard"))
    allocated_slots = prorate_slots(cumulative_excess) - prorate_slots(
        cumulative_excess - excess
    )
    # Small enough to coalesce and broadcast: at most one row per (shard, target) pair.
    quotas = (
        flows.coalesce(1)
        .withColumn("swapped", num_swaps)
        .withColumn("room", allocated_slots)
    )
    moves_with_quotas = ranked.join(broadcast(quotas), ["shard", "target"])
    return moves_with_quotas.where("place - first < swapped + room").select(
        "node", "target"
    )


def _count_shard_sizes(assignments: DataFrame, num_shards: int) -> list[int]:
    counts = dict(assignments.groupBy("shard").count().collect())
    return [counts.get(shard, 0) for shard in range(num_shards)]


def _assign_slots(
    nodes: DataFrame, assignments: DataFrame, capacities: list[int]
) -> DataFrame:
    """Assign the first slots of each shard to its linked nodes and the rest to unlinked nodes."""
    num_shards = len(capacities)
    shard_sizes = _count_shard_sizes(assignments, len(capacities))
    ordered = nodes.join(assignments.select("node", "shard"), "node", "left")
    ordered = ordered.orderBy(asc_nulls_last("shard"), "node").drop("node", "shard")

    # Each shard gets two row ranges. All linked-node ranges come first, then all unlinked ones.
    lengths = [
        *shard_sizes,
        *(cap - size for cap, size in zip(capacities, shard_sizes)),
    ]
    row_ranges = arrays_zip(
        lit(2 * list(range(num_shards))).alias("shard"),
        lit([0] * num_shards + shard_sizes).alias("first_slot"),
        lit([0, *accumulate(lengths[:-1])]).alias("start"),
        lit(list(accumulate(lengths))).alias("stop"),
    )
    bin_size = max(capacities[0], 1)
    bin_id = explode(
        expr(f"sequence(start div {bin_size}, stop div {bin_size})")
    ).alias("near")
    lookup = nodes.sparkSession.range(1).select(inline(row_ranges)).select("*", bin_id)
    in_range = expr(f"place div {bin_size} = near AND start <= place AND place < stop")
    slot = (col("place") - col("start") + col("first_slot")).alias("slot")
    numbered = with_row_numbers(ordered, "place").join(broadcast(lookup), in_range)
    return numbered.select(*ordered.columns, "shard", slot)
