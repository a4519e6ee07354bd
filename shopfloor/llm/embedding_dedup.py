"""Near-duplicate vectors by NN-descent.

Every vector starts with the nearest vectors of a few small random cells.
These lists are refined through neighbours of neighbours: vectors that share
a neighbour are compared, and each keeps the nearest it has seen. Pairs of
the lists that reach the threshold join vectors to groups. A list full of
such pairs may be too short for its vector. These vectors are searched again,
each for the nearest outside its own group, and groups that prove linked are
joined, until no more are found. All links inside a group are then counted in
blocks and never written out.
An audit compares a set of vectors with all others; while they miss too many
links, more cells and rounds follow. Every vector counts the same there, so
a large group cannot hide what small ones miss.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.components import connected_components
from shopfloor.llm.tables import checkpointed, join_groups
from shopfloor.sources.workspace import stored

# Vectors compared at once in a cell and in a pair of blocks; rows of neighbours given to one task call.
CELL_ROWS, BLOCK_ROWS, CENTER_ROWS = 512, 2048, 20_000
CELLS = 3
# Vectors compared with all others, at first and at most; how many of them must have links, and up to how many links count as few.
AUDITED, MOST_AUDITED, LINKED, FEW_LINKS = 1000, 8000, 200, 100
LIST = "node long, to long, cosine double"


def is_usable(embedding: Column) -> Column:
    """Whether a vector has a direction: not NULL, no NULL or non-finite component, and not all zero."""
    wide = F.transform(embedding, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(wide, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, threshold: float = 0.98, neighbours: int = 8, recall: float = 0.98, most_rounds: int = 6) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two vectors are linked if their labels are equal and their cosine, in
    double precision, is at least ``threshold``. ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest vec_id that links
    reach, and rows with that id are kept. Rows without a label or with an
    unusable vector (see ``is_usable``), and vectors of different lengths,
    link with nothing. Equal vectors are compared once and count as often as they
    occur. Rows with a NULL id count as links, but never name a component
    that has another id. If the vectors of an audit still miss more than
    ``recall`` allows after ``most_rounds``, a warning says so.
    """
    usable = F.col("label").isNotNull() & is_usable(F.col("embedding"))
    rows = vectors.select("vec_id", "embedding", "label").withColumn("usable", usable)
    same = ["label", "embedding"]
    nodes = stored(
        rows.where("usable").groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    found = _groups(nodes, threshold, neighbours, recall, most_rounds)
    lowest = checkpointed(found.groupBy("component").agg(F.min("vec_id").alias("component_id"), F.count("*").alias("members")))
    linked = join_groups(found, lowest, ["component"], "members").select("node", "links", "component_id")
    per_vector = stored(
        nodes.join(linked, "node", "left").select(
            *same, "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
        ),
        "linked-vectors",
    )
    single = rows.where(~F.col("usable")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = join_groups(rows.where("usable"), per_vector, same, "copies").select("vec_id", "n_links", "component_id").unionByName(single)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _groups(nodes: DataFrame, threshold: float, neighbours: int, recall: float, most_rounds: int) -> DataFrame:
    """The linked nodes: ``node``, ``vec_id``, ``links`` and ``component``."""
    total = nodes.count()
    single = nodes.withColumn("component", F.col("node"))
    lists = groups = links = None
    for turn in range(most_rounds):
        fresh = _cell_lists(single, neighbours, seed=turn)
        lists = _nearest(fresh if lists is None else lists.unionByName(fresh), neighbours)
        lists = _descend(single, lists, total, threshold, neighbours)
        near = lists.where(F.col("cosine") >= threshold)
        full = checkpointed(near.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") >= neighbours).select("node"))
        groups = _join_linked(nodes.join(full, "node"), _merged(groups, near), threshold, neighbours, seed=turn)
        found = checkpointed(_count_links(nodes.join(groups, "node"), threshold))
        share = _audit(nodes, found, total, threshold)
        before, links = links, found.agg(F.sum("links")).first()[0]
        # Where links are too rare for an audit, a round without a new one ends the search.
        if links == before if share is None else share >= recall:
            break
    else:
        warnings.warn(f"near vectors: links are missing after {most_rounds} rounds; share found: {share or 'unknown'}", stacklevel=3)
    return found


def _merged(groups: DataFrame | None, near: DataFrame) -> DataFrame:
    """The components of ``groups`` after the pairs ``near`` have linked them."""
    links = near.select("node", "to")
    if groups is not None:
        links = links.unionByName(groups.select("node", F.col("component").alias("to")))
    return checkpointed(connected_components(links, "node", "to"))


def _join_linked(full: DataFrame, groups: DataFrame, threshold: float, neighbours: int, seed: int) -> DataFrame:
    """``groups`` joined where vectors with ``full`` lists link them.

    A link between two groups is in neither list only if both are full, so
    no other vectors are searched. Each search lists only vectors of other
    groups; every link it finds makes two groups one, so the searches end.
    """
    total, search = full.count(), 0
    while total:
        search += 1
        nodes = checkpointed(full.join(groups, "node"))
        lists = _nearest(_cell_lists(nodes, neighbours, seed=1000 * search + seed), neighbours)
        if lists.isEmpty():
            break
        across = _descend(nodes, lists, total, threshold, neighbours).where(F.col("cosine") >= threshold)
        if across.isEmpty():
            break
        groups = _merged(groups, across)
    return groups


def _directions(embeddings: pd.Series | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in embeddings])
    # Scaling first keeps very large and very small components from overflowing when squared.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cell_lists(nodes: DataFrame, neighbours: int, seed: int) -> DataFrame:
    """Lists from cells: vectors of one label on the same sides of random planes. A crowded cell is dealt to several tasks.

    Only vectors of different ``component`` are listed for each other. The
    number of planes follows from the label's size; small labels are one cell.
    """
    large = nodes.groupBy("label").agg(F.ceil(F.log2(F.count("*") / CELL_ROWS)).cast("int").alias("planes")).where("planes > 0")
    planed = nodes.join(F.broadcast(checkpointed(large)), "label", "left").select("node", "component", "label", "embedding", F.coalesce("planes", F.lit(0)).alias("planes"))
    celled = planed.mapInArrow(
        partial(_cells, seed=seed), f"turn int, cell long, node long, component long, label {nodes.schema['label'].dataType.simpleString()}, embedding array<double>"
    )
    keys = ["turn", "label", "size", "cell"]
    celled = celled.withColumn("size", F.size("embedding"))
    counts = checkpointed(celled.groupBy(*keys).agg(F.ceil(F.count("*") / (4 * CELL_ROWS)).alias("parts")))
    dealt = join_groups(celled, counts, keys, "parts").withColumn("part", F.pmod(F.xxhash64("node", "turn", F.lit(seed)), "parts"))
    return dealt.groupBy(*keys, "part").applyInPandas(partial(_within, neighbours=neighbours), LIST)


def _cells(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.asarray(v, np.float64) for v in batch.column("embedding").to_pylist()]
        planes = batch.column("planes").to_numpy()
        most = int(planes.max(initial=0))
        for turn in range(CELLS):
            cell = np.zeros(len(vectors), np.int64)
            for size in {len(v) for v in vectors}:
                own = np.array([len(v) == size for v in vectors])
                # Drawn plane by plane, so that the first ones are the same in every batch.
                normals = np.random.default_rng((seed, turn, size)).normal(size=(most, size))
                sides = _directions([v for v in vectors if len(v) == size]) @ normals.T > 0
                sides &= np.arange(most) < planes[own, None]
                cell[own] = sides @ (1 << np.arange(most, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(vectors), turn), pa.int32()), pa.array(cell), *(batch.column(c) for c in ("node", "component", "label")), pa.array(vectors, pa.list_(pa.float64()))],
                ["turn", "cell", "node", "component", "label", "embedding"],
            )


def _within(cell: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    return _best(cell, np.full(len(cell), -2.0), neighbours)


def _best(rows: pd.DataFrame, last: np.ndarray, neighbours: int) -> pd.DataFrame:
    """For each row the nearest others among them that are of another component and nearer than its ``last``."""
    ids, component, directions = rows["node"].to_numpy(), rows["component"].to_numpy(), _directions(rows["embedding"])
    cosines = directions @ directions.T
    cosines[component[:, None] == component[None, :]] = -3
    width = min(neighbours, len(ids) - 1)
    if width < 1:
        return pd.DataFrame({"node": ids[:0], "to": ids[:0], "cosine": np.zeros(0)})
    order = np.argpartition(-cosines, width - 1, axis=1)[:, :width]
    best = np.take_along_axis(cosines, order, 1)
    nearer = best > last[:, None]
    return pd.DataFrame({"node": np.repeat(ids, nearer.sum(axis=1)), "to": ids[order[nearer]], "cosine": best[nearer]})


def _nearest(lists: DataFrame, neighbours: int) -> DataFrame:
    """Each node's list cut to its nearest; what is gathered per node has a bound of a few lists."""
    best = F.slice(F.sort_array(F.collect_set(F.struct("cosine", "to")), asc=False), 1, neighbours)
    one = lists.groupBy("node", "to").agg(F.max("cosine").alias("cosine"))
    return checkpointed(one.groupBy("node").agg(best.alias("best")).select("node", F.explode("best").alias("b")).select("node", "b.to", "b.cosine"))


def _descend(nodes: DataFrame, lists: DataFrame, total: int, threshold: float, neighbours: int, most_rounds: int = 4) -> DataFrame:
    """Refine the lists until they gain hardly any pair at the threshold, measured by the lists with room for more."""
    reached, _ = _reached(lists, threshold, neighbours)
    for _ in range(most_rounds):
        # Some vectors are in very many lists; the members of such a center are dealt to several tasks.
        members = reduce(DataFrame.union, (lists.select("node", "to"), lists.select("to", "node"), nodes.select("node", "node"))).toDF("center", "member").distinct()
        # A list with room left takes any vector.
        last = lists.groupBy("node").agg(F.when(F.count("*") >= neighbours, F.min("cosine")).alias("last"))
        members = checkpointed(members)
        sizes = checkpointed(members.groupBy("center").agg(F.count("*").alias("size")))
        # Being a member is mutual, so a vector is sent to as many centers as it has members itself.
        vectors = checkpointed(nodes.select("node", "component", "embedding").join(last, "node", "left").join(sizes.toDF("node", "sent"), "node"))
        tasks = F.lit(max(1, total * 2 * neighbours // CENTER_ROWS))
        part = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / CELL_ROWS))
        joined = join_groups(join_groups(members, sizes, ["center"], "size").withColumnRenamed("member", "node"), vectors, ["node"], "sent")
        joined = joined.withColumn("task", F.pmod(F.xxhash64("center", part), tasks))
        better = joined.select("task", "center", "node", "component", "embedding", "last").groupBy("task").applyInPandas(partial(_local_join, neighbours=neighbours), LIST)
        lists = _nearest(lists.unionByName(better), neighbours)
        before, (reached, open_pairs) = reached, _reached(lists, threshold, neighbours)
        if reached - before <= 0.002 * open_pairs:
            break
    return lists


def _reached(lists: DataFrame, threshold: float, neighbours: int) -> tuple[int, int]:
    """The number of pairs at the threshold, in all lists and in those that are not full of them."""
    pairs = lists.where(F.col("cosine") >= threshold).groupBy("node").agg(F.count("*").alias("n"))
    every, some = pairs.agg(F.sum("n"), F.sum(F.when(F.col("n") < neighbours, F.col("n")))).first()
    return every or 0, some or 0


def _local_join(group: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """Compare the members of each center; return pairs nearer than the last of the member's list."""
    group = group.sort_values("center", kind="stable")
    last = group["last"].fillna(-2).to_numpy()
    edges = np.flatnonzero(np.diff(group["center"].to_numpy(), prepend=-1, append=-1))
    found = []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        for k in range(start, end, CELL_ROWS):
            part = slice(k, min(end, k + CELL_ROWS))
            found.append(_best(group.iloc[part], last[part], neighbours))
    return pd.concat(found).drop_duplicates(["node", "to"])


def _count_links(grouped: DataFrame, threshold: float) -> DataFrame:
    """All links inside each group, counted in pairs of blocks."""
    counts = checkpointed(grouped.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    blocks = (
        join_groups(grouped, counts, ["component"], "blocks")
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})
        .select("component", "x", "y", "own", "node", "vec_id", "copies", "embedding")
    )
    parts = blocks.groupBy("component", "x", "y").applyInPandas(partial(_pair_links, threshold=threshold), "node long, vec_id long, component long, links long")
    return parts.groupBy("node", "vec_id", "component").agg(F.sum("links").alias("links"))


def _pair_links(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    rows, own, copies = _directions(block["embedding"]), block["own"].to_numpy(), block["copies"].to_numpy()
    near = rows @ rows.T >= threshold
    np.fill_diagonal(near, False)
    if block["x"].iloc[0] != block["y"].iloc[0]:
        # Pairs within one block are counted where that block meets itself.
        near &= own[:, None] != own[None, :]
    return block[["node", "vec_id", "component"]].assign(links=near @ copies)


def _audit(nodes: DataFrame, found: DataFrame, total: int, threshold: float) -> float | None:
    """The share of its links that was found for a vector, on average over a set of vectors compared with all others.

    Vectors with few links and with many are averaged apart, and the lower
    share counts. More vectors are compared if too few of the first have
    links with few others; None if that is not enough either.
    """
    for most in (AUDITED, MOST_AUDITED):
        asked = nodes.orderBy(F.xxhash64("node")).limit(most).select("node", "label", "embedding").collect()
        queries = nodes.sparkSession.sparkContext.broadcast([(r[0], r[1], np.array(r[2], np.float64)) for r in asked])
        true = nodes.select("label", "embedding", "node", "copies").mapInArrow(partial(_audit_links, queries=queries, threshold=threshold), "node long, links long")
        true = true.groupBy("node").agg(F.sum("links").alias("true")).where(F.col("true") > 0)
        share = F.least("true", F.coalesce("links", F.lit(0))) / F.col("true")
        shares = true.join(found, "node", "left").groupBy((F.col("true") <= FEW_LINKS).alias("few")).agg(F.count("*"), F.avg(share)).collect()
        if total <= most or any(few and n >= LINKED for few, n, _ in shares):
            return min((mean for _, _, mean in shares), default=1.0)
    return None


def _audit_links(batches: Iterator[pa.RecordBatch], queries, threshold: float) -> Iterator[pa.RecordBatch]:
    asked = queries.value
    for batch in batches:
        vectors = batch.column("embedding").to_pylist()
        keys = [(label, len(v)) for label, v in zip(batch.column("label").to_pylist(), vectors, strict=True)]
        ids, copies = batch.column("node").to_numpy(), batch.column("copies").to_numpy()
        for key in set(keys):
            own = np.flatnonzero([k == key for k in keys])
            of_key = [(node, v) for node, label, v in asked if (label, len(v)) == key]
            rows = _directions([vectors[k] for k in own])
            for start in range(0, len(of_key), AUDITED):
                wanted = of_key[start : start + AUDITED]
                near = _directions([v for _, v in wanted]) @ rows.T >= threshold
                near &= np.array([n for n, _ in wanted])[:, None] != ids[own][None, :]
                yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in wanted], pa.int64()), pa.array(near @ copies[own], pa.int64())], ["node", "links"])
