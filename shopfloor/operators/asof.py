"""What a search could show at an earlier time, before later lines had arrived."""

from __future__ import annotations

from bisect import insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor import schema as S
from shopfloor.operators.filters import SEARCH_LIMIT, search_order
from shopfloor.operators.requests import KEY, parse_search_requests
from shopfloor.sources.workspace import stored

# Searches that one task answers at once, and lines it looks through at a time for one of them.
SEARCHES, STEP = 5000, 1024
# Lines that a partition of the input should have at most: each task sorts its own, once for searches of a machine and once for others.
LINES_AT_ONCE = 100_000


def search_as_of_request(requests: DataFrame, lines: DataFrame, limit: int = SEARCH_LIMIT, parts: int | None = None) -> DataFrame:
    """Answer every logged search from the lines that had arrived when it was made.

    ``requests`` are the logged requests with ``requested_at``; ``lines`` are
    typed and enriched lines with ``received_at``. One row per request and
    returned line, as ``batch_search_requests`` gives them. A search without
    answer, or with an invalid date, has no row.

    A line can only be in an answer if it was among the first ``limit`` of its
    day when it arrived, as arrivals never bring it forward. So each task keeps
    just those lines, few of them per day however many arrive, and the
    searches of a machine and shift are answered from them together. ``parts``
    is the number of partitions for the lines kept; it should grow with the
    table, as each task sorts its own. By default it is that of the session's shuffles.
    """
    deal = lambda df, *by: df.repartition(*([parts] if parts else []), *by)
    valid, _ = parse_search_requests(requests, keep=["requested_at"])
    asked = valid.select(
        "request_id", "requested_at", "d0", "d1", F.col("m").isNotNull().alias("has_m"), F.col("s").isNotNull().alias("has_s"),
        F.coalesce("m", F.lit("")).alias("km"), F.coalesce("s", F.lit("")).alias("ks"),
    )
    # A line is sent at most twice, whatever the shifts asked for: to searches that name its machine and to those that name none.
    scopes = F.array(*(
        F.struct(F.lit(r["has_m"]).alias("has_m"), (F.col(S.MACHINE) if r["has_m"] else F.lit("")).alias("km"))
        for r in asked.select("has_m").distinct().collect() or [{"has_m": False}]
    ))
    # One small row per machine asked for. Joined by a shuffle, all lines would meet in the task of the searches that name none.
    shifts = asked.groupBy(*KEY).agg(F.ceil(F.count("*") / SEARCHES).cast("int").alias("parts"))
    by_machine = stored(shifts.groupBy("has_m", "km").agg(F.collect_list(F.struct("has_s", "ks", "parts")).alias("shifts")), "searched-keys")
    wanted = by_machine.select("has_m", "km", F.inline("shifts"))
    # A search without a shift has an empty one in its key.
    rows = lines.select(F.inline(scopes), S.RECEIVED_AT, *S.ENRICHED_COLUMNS).join(F.broadcast(by_machine), ["has_m", "km"]).withColumns({
        "for_any": F.array_contains("shifts.ks", F.lit("")),
        "for_shift": F.coalesce((F.col(S.SHIFT) != "") & F.array_contains("shifts.ks", F.col(S.SHIFT)), F.lit(False)),
    }).drop("shifts").where("for_any or for_shift")
    group = ["has_m", "km", S.DATE]
    seen = first_on_arrival(deal(first_on_arrival(rows, group, limit), *group), group, limit)
    kinds = F.array(F.struct(F.lit(False).alias("has_s"), F.lit("").alias("ks"), F.col("for_any").alias("kept")),
                    F.struct(F.lit(True).alias("has_s"), F.col(S.SHIFT).alias("ks"), F.col("for_shift").alias("kept")))
    kept = seen.select("has_m", "km", F.inline(kinds), "place", S.RECEIVED_AT, *S.ENRICHED_COLUMNS).where("kept").drop("kept")
    # Many searches of one kind are dealt to several tasks, each with all lines kept for it.
    lines_of = kept.join(F.broadcast(wanted), KEY).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    dealt = asked.join(F.broadcast(wanted), KEY).withColumn("part", F.pmod(F.xxhash64("request_id"), "parts").cast("int")).drop("parts")
    answers = deal(dealt, *KEY, "part").groupBy(*KEY, "part").cogroup(deal(lines_of, *KEY, "part").groupBy(*KEY, "part"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.select(*S.ENRICHED_COLUMNS).schema)
    return answers.applyInArrow(partial(_answer, limit=limit), f"request_id {requests.schema['request_id'].dataType.simpleString()}, rank int, {fields}")


def first_on_arrival(rows: DataFrame, group: list[str], limit: int) -> DataFrame:
    """The rows that were among the first ``limit`` of their ``group``, or of their shift in it, in search order, when they arrived.

    ``for_any`` says whether searches of any shift can still need a row, and
    ``for_shift`` whether searches of its own shift can. Looks at each partition by itself, so rows of a group that lies in several
    partitions may be kept needlessly, but none is missed. ``place`` numbers
    the rows of a partition in search order.
    """
    # The numbers are given out in the order of the first sort; the second brings the rows in order of arrival.
    placed = rows.drop("place").sortWithinPartitions(*group, *search_order()).withColumn("place", F.monotonically_increasing_id())
    return placed.sortWithinPartitions(*group, S.RECEIVED_AT).mapInArrow(partial(_keep_first, group=group, limit=limit), placed.schema)


def _keep_first(batches: Iterator[pa.RecordBatch], group: list[str], limit: int) -> Iterator[pa.RecordBatch]:
    current, first = None, defaultdict(list)
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = [batch.column(c).dictionary_encode("encode").indices.to_numpy() for c in group]
        starts = np.flatnonzero(np.any([np.diff(c, prepend=-1) != 0 for c in codes], axis=0)).tolist()
        places, shifts, for_any, for_shift = (batch.column(c).to_pylist() for c in ("place", S.SHIFT, "for_any", "for_shift"))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            key = [batch.column(c)[start].as_py() for c in group]
            if key != current:
                current, first = key, defaultdict(list)
            for k in range(start, end):
                # No search names an empty shift, so that stands for any.
                for_any[k] = for_any[k] and _is_early(places[k], first[""], limit)
                for_shift[k] = for_shift[k] and _is_early(places[k], first[shifts[k]], limit)
        flags = {"for_any": pa.array(for_any, pa.bool_()), "for_shift": pa.array(for_shift, pa.bool_())}
        found = pa.RecordBatch.from_arrays([flags.get(c, batch.column(c)) for c in batch.schema.names], schema=batch.schema)
        yield found.filter(pc.or_(*flags.values()))


def _is_early(place: int, first: list[int], limit: int) -> bool:
    """Whether ``place`` is among the ``limit`` lowest so far, which ``first`` keeps in order."""
    if len(first) >= limit and place > first[-1]:
        return False
    insort(first, place)
    del first[limit:]
    return True


def _answer(searches: pa.Table, lines: pa.Table, limit: int) -> pa.Table:
    # NULL dates come first, as in the search order, and lie in no date range.
    day = lines.column(S.DATE).cast(pa.int32()).fill_null(-(2**31)).to_numpy().astype(np.int64)
    order = np.lexsort((lines.column("place").to_numpy(), day))
    day, arrived = day[order], lines.column(S.RECEIVED_AT).cast(pa.int64()).to_numpy()[order]
    first = np.searchsorted(day, searches.column("d0").cast(pa.int32()).fill_null(-(2**31)).to_numpy())
    last = np.searchsorted(day, searches.column("d1").cast(pa.int32()).fill_null(2**31 - 1).to_numpy(), "right")
    # An upper bound alone leaves out NULL dates too.
    first = np.where(searches.column("d1").is_valid().to_numpy(), np.maximum(first, np.searchsorted(day, -(2**31), "right")), first)
    of, found = [], []
    for k, (start, end, asked) in enumerate(zip(first.tolist(), last.tolist(), searches.column("requested_at").cast(pa.int64()).to_pylist(), strict=True)):
        hits: list[int] = []
        while start < end and len(hits) < limit:
            hits += (start + np.flatnonzero(arrived[start : min(end, start + STEP)] <= asked)).tolist()
            start += STEP
        found.append(order[hits[:limit]].astype(np.int64) if hits else np.zeros(0, np.int64))
        of.append(np.full(len(found[-1]), k))
    ranks = [np.arange(1, len(x) + 1, dtype=np.int32) for x in found]
    rows = lines.select(S.ENRICHED_COLUMNS).take(pa.array(np.concatenate(found) if found else [], pa.int64()))
    ids = searches.column("request_id").take(pa.array(np.concatenate(of) if of else [], pa.int64()))
    return pa.Table.from_arrays([ids, pa.array(np.concatenate(ranks) if ranks else [], pa.int32()), *rows.columns], ["request_id", "rank", *S.ENRICHED_COLUMNS])
