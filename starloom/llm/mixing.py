"""Mixing of sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 and 1 and normalised: 1 keeps the
natural shares, 0 makes all sources equal.  The exponent is found by bisection as the smallest one at
which no source repeats more than ``max_repeats`` times, or the largest one whose weights reach a
target entropy.  The weights are then realised within a token budget: a source is read in whole
epochs, each a fresh permutation of its blocks and of the documents in them, and the last epoch stops
where the source's budget ends.

By default the budget is the smallest one at which every source is read at least once, so no document
is lost.  A null source is a source of its own.  A document without tokens counts as one token, so it is
placed too.  Repeated rows stay apart; extra columns pass through.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of each source.  They only carry token counts, so a large source needs no more of them.
BLOCKS = 64


def temperature_weights(tokens: Mapping[object, int], exponent: float) -> dict[object, float]:
    """Normalised weights: token shares raised to ``exponent``."""
    largest = max(tokens.values())
    raised = {k: (n / largest) ** exponent for k, n in tokens.items()}
    total = sum(raised.values())
    return {k: x / total for k, x in raised.items()}


def _bisect(holds: Callable[[float], bool], steps: int = 60) -> float:
    """Smallest exponent in [0, 1] at which ``holds`` is true, given that it stays true above."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def find_exponent(
    tokens: Mapping[object, int], max_repeats: float | None = None, entropy: float | None = None
) -> float:
    """Exponent that meets the limits.

    ``max_repeats``: the smallest source is read at most that often while the largest is read once.
    ``entropy`` (in bits): the mix stays as close to the natural shares as that entropy allows; it is
    met as far as the repetition limit permits.
    """
    least = 0.0
    if max_repeats is not None:
        ratio = max(tokens.values()) / min(tokens.values())
        least = _bisect(lambda a: ratio ** (1 - a) <= max_repeats)
    if entropy is None:
        return least

    def too_even(a: float) -> bool:
        return -sum(w * math.log2(w) for w in temperature_weights(tokens, a).values() if w) < entropy

    return max(least, _bisect(too_even))


def mix_sources(
    documents: DataFrame,
    tokens: Column,
    source: str = "source",
    max_repeats: float | None = 4.0,
    entropy: float | None = None,
    budget: float | None = None,
    seed: int = 17,
) -> DataFrame:
    """The documents of the mix, with ``mix_epoch`` (from 0) and ``mix_order`` (0 to 1).

    Read in the order of ``mix_order``, every stretch of the mix has the target weights.  Rows are placed by
    hashes within blocks of known size, so no document is shuffled.  ``BLOCKS`` token counts for each
    source come to the driver, which bounds the number of sources to what fits there.
    """
    columns = [c for c in documents.columns if c not in ("mix_epoch", "mix_order")]
    row = F.xxhash64(*columns)
    size = F.greatest(F.coalesce(tokens, F.lit(0)).cast("double"), F.lit(1.0))
    block = F.pmod(row, F.lit(BLOCKS)).cast("int")
    counts = documents.groupBy(F.col(source).alias("s"), block.alias("b")).agg(F.sum(size).alias("n")).collect()
    plan = plan_blocks({(r.s, r.b): r.n for r in counts}, max_repeats, entropy, budget, seed)
    kind = documents.schema[source].dataType.simpleString()
    parts = documents.sparkSession.createDataFrame(
        plan, f"_s {kind}, _b int, _parts array<struct<epoch: int, start: double, size: double, stop: double>>"
    )
    place = F.pmod(F.xxhash64(row, "_part.epoch", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return (
        documents.join(F.broadcast(parts), F.col(source).eqNullSafe(F.col("_s")) & (block == F.col("_b")))
        .select(*columns, F.explode("_parts").alias("_part"))
        .withColumn("mix_order", F.col("_part.start") + place * F.col("_part.size"))
        .filter("mix_order < _part.stop")
        .select(*columns, F.col("_part.epoch").alias("mix_epoch"), "mix_order")
    )


def plan_blocks(
    counts: Mapping[tuple[object, int], float],
    max_repeats: float | None,
    entropy: float | None,
    budget: float | None,
    seed: int,
) -> list[tuple]:
    """Where each (source, block) goes: its epochs, and the stretch of the mix that it fills in each.

    The blocks of a source are permuted anew in every epoch.
    """
    by_source: dict[object, dict[int, float]] = defaultdict(dict)
    for (s, b), n in counts.items():
        by_source[s][b] = n
    totals = {s: sum(sizes.values()) for s, sizes in by_source.items()}
    if not totals:
        return []
    weights = temperature_weights(totals, find_exponent(totals, max_repeats, entropy))
    if budget is None:
        budget = max(n / weights[s] for s, n in totals.items())
    plan = []
    for s in sorted(totals, key=str):
        epochs = weights[s] * budget / totals[s]
        # The number of whole and partial epochs; rounding errors start no new one.
        rounds = max(math.ceil(epochs - 1e-9), 1)
        blocks = sorted(by_source[s])
        parts: dict[int, list[tuple]] = {b: [] for b in blocks}
        for epoch in range(rounds):
            random.Random(f"{seed} {s} {epoch}").shuffle(blocks)
            before = 0.0
            for b in blocks:
                start = (epoch + before / totals[s]) / epochs
                if start < 1 - 1e-9:
                    last = epoch == rounds - 1 and rounds - epochs > 1e-9
                    parts[b].append((epoch, start, counts[s, b] / totals[s] / epochs, 1.0 if last else 2.0))
                before += counts[s, b]
        plan += [(s, b, p) for b, p in parts.items() if p]
    return plan
