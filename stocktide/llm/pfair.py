"""Compute one period, of any length, of the earliest-deadline-first Pfair schedule for integer shares.

The period is split into segments that tasks schedule independently, with the same result as a sequential pass from
slot 0. A task only needs to know which blocks are pending at the start of its segment. Their count at any slot, the
*backlog*, follows from the shares, because every slot serves one block. Which blocks are pending follows from earlier
backlog *minima*: if the backlog fell to ``k``, at most ``k`` of the blocks released by then remain, namely those with
the latest deadlines.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktide.llm.shipping import ship_library
from stocktide.sources.scratch import materialize

# (slot, number of blocks released but not yet scheduled before that slot)
BacklogMinimum = tuple[int, int]


def build_schedule(
    spark: SparkSession, shares: Sequence[int], stretch: int
) -> DataFrame:
    """Return one row per slot in a period: ``stream`` (index into ``shares``), ``turn`` (block index) and ``turn_slot``."""
    period = sum(shares)

    def find_segment_minima(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["start"].to_pylist():
                end = min(start + stretch, period)
                minima = [
                    (end, *minimum)
                    for minimum in find_backlog_minima(shares, start, end)
                ]
                yield pa.record_batch(
                    list(zip(*minima, strict=True)),
                    names=["known_from", "slot", "backlog"],
                )

    def schedule_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, arrow_minima in zip(
                batch["start"].to_pylist(), batch["lows"], strict=True
            ):
                minima = [
                    (minimum["slot"], minimum["backlog"])
                    for minimum in arrow_minima.as_py() or []
                ]
                assignments = islice(
                    earliest_deadline_first(shares, start, minima), stretch
                )
                rows = [
                    (*assignment, slot)
                    for slot, assignment in enumerate(assignments, start)
                ]
                yield pa.record_batch(
                    list(zip(*rows, strict=True)), names=["stream", "turn", "turn_slot"]
                )

    ship_library(spark)
    n_partitions = min(
        period // stretch + 1, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    segment_starts = spark.range(0, period, stretch, n_partitions).toDF("start")
    # A minimum applies to all later segments until superseded by a newer one with the same backlog.
    superseded_at = F.lead("known_from", 1, period).over(
        Window.partitionBy("backlog").orderBy("known_from")
    )
    prior_minima = (
        segment_starts.mapInArrow(
            find_segment_minima, "known_from bigint, slot bigint, backlog bigint"
        )
        .filter(F.col("known_from") < period)
        .withColumn("known_until", superseded_at - 1)
        .withColumn(
            "start", F.expr(f"explode(sequence(known_from, known_until, {stretch}L))")
        )
        .groupBy("start")
        .agg(F.collect_list(F.struct("slot", "backlog")).alias("lows"))
    )
    segments = segment_starts.join(
        prior_minima.hint("merge"), "start", "left"
    ).repartition(n_partitions)
    return materialize(
        segments.mapInArrow(
            schedule_segments, "stream bigint, turn bigint, turn_slot bigint"
        ),
        "schedule",
    )


def earliest_deadline_first(
    shares: Sequence[int], start: int = 0, minima: Iterable[BacklogMinimum] = ()
) -> Iterator[tuple[int, int]]:
    """Yield the source and block index for each slot in one period. Deadline ties go to the lower source index.

    To resume at a later slot ``start``, pass the ``minima`` from ``find_backlog_minima`` for all slots up to it.
    """
    period = sum(shares)
    scheduled_counts = _count_scheduled_before(shares, start, minima)
    release_queue = sorted(
        (block * period // shares[source], source, block)
        for source, block in enumerate(scheduled_counts)
    )
    ready_queue = []
    for slot in range(start, period):
        while release_queue and release_queue[0][0] <= slot:
            _, source, block = heapq.heappop(release_queue)
            heapq.heappush(
                ready_queue,
                (_ceil_div((block + 1) * period, shares[source]), source, block),
            )
        _, source, block = heapq.heappop(ready_queue)
        heapq.heappush(
            release_queue, ((block + 1) * period // shares[source], source, block + 1)
        )
        yield source, block


def find_backlog_minima(
    shares: Sequence[int], start: int, end: int
) -> list[BacklogMinimum]:
    """Return ``(slot, backlog)`` for slots in ``(start, end]`` with a lower backlog than all later slots in that range."""
    period = sum(shares)
    release_counts = Counter(
        block * period // share
        for share in shares
        for block in range(
            _ceil_div(start * share, period), _ceil_div(end * share, period)
        )
    )
    backlog = sum(_ceil_div(start * share, period) for share in shares) - start
    minima = []
    for slot in range(start, end):
        backlog += release_counts[slot] - 1
        while minima and minima[-1][1] >= backlog:
            minima.pop()
        minima.append((slot + 1, backlog))
    return minima


def _count_scheduled_before(
    shares: Sequence[int], start: int, minima: Iterable[BacklogMinimum]
) -> list[int]:
    """Count each source's blocks scheduled before ``start``: those due by then, plus any scheduled early."""
    period, minima = sum(shares), sorted(minima)
    slots = [slot for slot, _ in minima]
    suffix_minima = list(accumulate((backlog for _, backlog in reversed(minima)), min))[
        ::-1
    ]
    scheduled_counts = [start * share // period for share in shares]
    boundary_blocks = [
        (block * period // share, _ceil_div((block + 1) * period, share), source)
        for source, (block, share) in enumerate(
            zip(scheduled_counts, shares, strict=True)
        )
        if start * share % period
    ]
    pending = []
    for release, deadline, source in sorted(boundary_blocks):
        heapq.heappush(pending, (deadline, source))
        if len(pending) > suffix_minima[bisect_right(slots, release)]:
            scheduled_counts[heapq.heappop(pending)[1]] += 1
    return scheduled_counts


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
