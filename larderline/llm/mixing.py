"""Mix sources to target weights, solving a subset sum to meet each source's token budget.

Each source is repeated in full as many times as its target allows. To fill the remainder, its
documents are counted by exact length, a bounded knapsack picks how many of each length get an extra
copy, and seeded sampling picks which ones. Only the length histogram is gathered in a single task.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, greatest, lit, row_number, struct, xxhash64

from larderline.llm.corpus import salt, unique_column_name
from larderline.llm.tasks import map_groups
from larderline.storage.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Weights are specified per source, so more sources than this is rejected as a likely mistake.
MAX_SOURCES = 100_000
# Tokens of each budget reserved for the knapsack, on top of the longest document's length.
_KNAPSACK_TOKENS = 32_768


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size_col: str = "size",
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    output_col: str = "mix",
) -> DataFrame:
    """Add a struct ``output_col`` with ``source_size``, ``target`` and the ``copies`` to include.

    ``docs`` must have ``doc_id``, ``source`` and a token count in ``size_col``. A fraction
    ``share`` of all tokens is allocated to sources by ``weights``: a mapping, or a function that
    builds one from the sources in code point order, nulls last. No document gets more than
    ``max_repeats`` copies.

    Null is treated as a regular source, and sources without a weight get no tokens. Null sizes
    count as 0, and documents of size 0 are never selected. Duplicate rows and null ids are sampled
    individually. A document of any length is included in full if that brings its source closer to
    the target. Other columns pass through, empty input gives empty output, and the result is
    deterministic for a given seed.
    """
    length = greatest(col(size_col).cast("long"), lit(0))
    sample_hash = xxhash64(
        lit(seed), "doc_id", *sorted({"text", "text_hash"} & set(docs.columns))
    )
    cell_col = unique_column_name(docs, "_cell")
    plan_col = unique_column_name(docs, "_plan")
    cell_key = struct("source", length.alias("size"), salt(sample_hash).alias("salt"))
    keyed_docs = docs.withColumn(cell_col, cell_key)
    cell_counts = materialize(keyed_docs.groupBy(col(cell_col).alias("cell")).count())

    totals = cell_counts.groupBy("cell.source").agg(expr("sum(cell.size * count)"))
    sizes = dict(totals.take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"A mix can have at most {MAX_SOURCES} sources")
    if callable(weights):
        weights = weights(sorted(sizes, key=lambda source: (source is None, source)))
    targets = allocate_capped_targets(
        sizes, weights, Fraction(share) * sum(sizes.values()), max_repeats
    )

    plans = _allocate_cell_quotas(cell_counts, targets, seed).toDF(cell_col, plan_col)
    is_sampled = (
        row_number().over(Window.partitionBy(cell_col).orderBy(sample_hash))
        <= col(plan_col).quota
    )
    copies = (col(plan_col).passes + is_sampled.cast("int")).alias("copies")
    mix = struct(f"{plan_col}.source_size", f"{plan_col}.target", copies)
    return (
        keyed_docs.join(plans.hint("merge"), cell_col)
        .withColumn(output_col, mix)
        .drop(cell_col, plan_col)
    )


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, redistributing any excess over a source's cap by weight too."""
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        cap = Fraction(max_repeats * sizes[source])
        targets[source] = min(cap, budget * active_weights[source] / remaining_weight)
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def fit_token_budget(
    lengths: Sequence[int], counts: Sequence[int], budget: int, seed: int
) -> list[int]:
    """Return how many documents of each length to select to get closest to ``budget`` tokens.

    All but a small reserve is allocated proportionally. This preserves the length distribution
    and makes the knapsack table scale with the longest document rather than the budget.
    """
    total_tokens = sum(length * count for length, count in zip(lengths, counts))
    proportional_budget = max(0, budget - _KNAPSACK_TOKENS - max(lengths, default=0))
    carry, quotas = 0, [0] * len(lengths)
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        if length := lengths[index]:
            carry += length * counts[index] * proportional_budget
            quotas[index] = min(counts[index], carry // (length * total_tokens))
            carry -= quotas[index] * length * total_tokens
            budget -= quotas[index] * length
    remaining_counts = [count - quota for count, quota in zip(counts, quotas)]
    for index, n_docs in _solve_bounded_knapsack(
        lengths, remaining_counts, budget, seed
    ):
        quotas[index] += n_docs
    return quotas


def _solve_bounded_knapsack(
    lengths: Sequence[int], counts: Sequence[int], budget: int, seed: int
) -> Iterator[tuple[int, int]]:
    """Solve the bounded knapsack, yielding (length index, document count) pairs.

    Binary splitting turns each count into items of 1, 2, 4, ... documents, which can form any
    quantity up to that count. The DP table records the item that first reached each sum.
    """
    items = []
    for index, (length, count) in enumerate(zip(lengths, counts)):
        count = min(count, 2 * budget // length) if length else 0
        item_size = 1
        while count > 0:
            items.append((index, min(item_size, count)))
            count = count - item_size
            item_size = 2 * item_size
    reachable = np.arange(2 * budget + 1) == 0
    backpointers = np.zeros(len(reachable), np.int32)
    for item_index in np.random.default_rng(abs(seed)).permutation(len(items)):
        if reachable[budget]:
            break
        index, n_docs = items[item_index]
        tokens = lengths[index] * n_docs
        new_sums = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_sums], backpointers[new_sums] = True, item_index
    sums = np.flatnonzero(reachable)
    remaining = sums[np.argmin(np.abs(sums - budget))]
    while remaining:
        index, n_docs = items[backpointers[remaining]]
        remaining -= lengths[index] * n_docs
        yield index, n_docs


def _allocate_cell_quotas(
    cell_counts: DataFrame, targets: Mapping[Source, Fraction], seed: int
) -> DataFrame:
    """Compute each cell's full ``passes`` over its source and its ``quota`` of extra copies.

    A cell is a (source, length, salt) group. Each source and length fills its quota in salt order.
    """

    def allocate_source_quotas(histogram: Iterator) -> Iterator[tuple]:
        (source, *_), lengths, counts = zip(*histogram)
        total_tokens = sum(length * count for length, count in zip(lengths, counts))
        passes, remainder = divmod(round(targets[source]), max(total_tokens, 1))
        for length, quota in zip(
            lengths, fit_token_budget(lengths, counts, remainder, seed)
        ):
            yield (source, length), total_tokens, float(targets[source]), (
                passes if length else 0
            ), quota

    length_counts = cell_counts.groupBy("cell.source", "cell.size").agg(
        expr("sum(count) AS documents"),
        expr("sort_array(collect_list(struct(cell.salt, count))) AS salts"),
    )
    quotas = map_groups(
        length_counts.drop("salts"),
        ["source"],
        allocate_source_quotas,
        "fitted struct<source: string, size: long>, "
        "source_size long, target double, passes int, quota long",
        order=["size"],
    )
    last_salt_sql = """aggregate(
        salts,
        struct(-1L AS salt, 0L AS taken, quota AS owed),
        (last, next) -> IF(last.owed > 0,
            struct(next.salt, last.owed AS taken, last.owed - next.count AS owed), last))"""
    quota_sql = "CASE WHEN salt < last.salt THEN count WHEN salt = last.salt THEN last.taken ELSE 0 END"
    return (
        length_counts.join(quotas.hint("merge"), expr("struct(source, size) = fitted"))
        .withColumn("last", expr(last_salt_sql))
        .selectExpr("*", "inline(salts)")
        .selectExpr(
            "struct(source, size, salt)",
            f"struct(source_size, target, passes, {quota_sql} AS quota)",
        )
    )
