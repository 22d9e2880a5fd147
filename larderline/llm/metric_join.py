"""An exact metric-space similarity join on sets, using Jaccard distance.

Each region is partitioned around a few pivots, with every member assigned to the Voronoi cell of
its nearest pivot. A member is also replicated (flagged ``guest``) to the cell of any earlier pivot
that is at most twice the join radius farther away; by the triangle inequality, no other member can
have a match there. Cells are joined recursively: by Spark until they fit in a task, then locally.

Pivots cannot separate members that are all roughly equidistant from them. Such regions fall back
to a block nested-loop join, skipping block pairs whose members are already known to be connected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from larderline.llm.corpus import with_group_aggregates
from larderline.llm.hashing import sorted_distinct
from larderline.llm.tasks import chunk_by_size, map_groups
from larderline.operators.joins import join_lookup
from larderline.storage.scratch import materialize, snapshot

_NUM_PIVOTS = 4
_LEAF_SIZE = 8
# Only split a region if its cells hold at most this fraction of its candidate pairs.
_MAX_SPLIT_RATIO = 0.9
# Minimum weight per set, which bounds a task's member count as well as its total size.
_MIN_WEIGHT = 1_024
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class MatchRule:
    """Two sets are linked if their similarity is at least ``threshold``.

    If ``every_link`` is false, only enough links to preserve the connected components are required.
    """

    threshold: Fraction
    every_link: bool


def join_regions(
    members: DataFrame, shingle_sets: DataFrame, rule: MatchRule, task_shingles: int
) -> DataFrame:
    """Return linked nodes ``a`` and ``b`` for members with ``region``, ``node`` and ``n_shingles``.

    Partitioning is planned on these narrow rows. Each node's ``shingles`` in the materialized
    ``shingle_sets`` are shuffled only to the tasks that compare them: ``task_shingles`` at a time,
    or two sets if that is larger.
    """
    members = members.withColumn("guest", lit(False))
    link_dfs = []
    weight = F.sum(greatest("n_shingles", lit(_MIN_WEIGHT)))
    n_blocks = least(ceil(2 * weight / task_shingles), count("*"))
    while True:
        with_sizes = with_group_aggregates(
            members, ["region"], "node", blocks=n_blocks, size=count("*")
        )
        candidates = materialize(with_sizes.where("size > 1").drop("size"))
        small_regions = candidates.where("blocks <= 2")
        large_regions = candidates.where("blocks > 2")
        link_dfs.append(
            _join_regions_locally(_with_shingles(small_regions, shingle_sets), rule)
        )
        if large_regions.count() == 0:
            break
        assignments = _assign_to_pivots(
            materialize(_with_shingles(large_regions, shingle_sets)), rule
        )
        link_dfs.append(
            assignments.selectExpr("node AS a", "explode(linked_pivots) AS b")
        )
        with_stats = _with_split_stats(assignments)
        link_dfs.append(
            materialize(
                _join_regions_locally(
                    _block_pair_regions(with_stats.where("NOT splits")), rule
                )
            )
        )
        cells = with_stats.where("splits").withColumn("cell", explode("cells"))
        members = cells.selectExpr(
            "concat_ws('.', region, cell) AS region",
            "node",
            "n_shingles",
            "cell != home AS guest",
        )
        if members.count() == 0:
            break
    links = reduce(DataFrame.union, link_dfs).where("a != b")
    return links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _with_shingles(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    memberships = collect_list(struct(*members.drop("node").columns)).alias("places")
    memberships_by_node = snapshot(members.groupBy("node").agg(memberships))
    joined = join_lookup(
        shingle_sets.select("node", "shingles"), memberships_by_node, ["node"], "inner"
    )
    return joined.select("node", "shingles", inline("places"))


def _join_regions_locally(members: DataFrame, rule: MatchRule) -> DataFrame:
    def join_region(rows: Iterator) -> Iterator[tuple]:
        region = Region(list(rows), rule)
        is_replica = np.array([member.guest for member in region.members])
        yield from region.join(np.arange(len(is_replica)), is_replica)

    return map_groups(
        members, ["region"], join_region, "a binary, b binary", order=["node"]
    )


def _assign_to_pivots(members: DataFrame, rule: MatchRule) -> DataFrame:
    """Assign members to cells by distance to their region's pivots, one block at a time.

    ``core`` flags members linked to the highest-degree pivot or to one of its neighboring pivots.
    """

    def assign_block(rows: Iterator) -> Iterator[tuple]:
        region = Region(list(rows), rule)
        pivots = np.flatnonzero([not member.measured for member in region.members])
        distances, linked = region.measure(np.arange(len(region.members)), pivots)
        nearest_pivots, cells = voronoi_cells(distances, rule.threshold)
        is_core = linked[:, linked[linked[pivots].sum(axis=1).argmax()]].any(axis=1)
        for index, member in enumerate(region.members[len(pivots) :], len(pivots)):
            yield (
                *(
                    member.region,
                    member.node,
                    member.shingles,
                    len(member.shingles),
                    member.blocks,
                ),
                nearest_pivots[index],
                np.flatnonzero(cells[index]),
                [region.members[pivot].node for pivot in pivots[linked[index]]],
                bool(is_core[index]) and not rule.every_link,
            )

    sample_hash = xxhash64("region", "node")
    pivots = (
        members.groupBy("region", "blocks", pmod(sample_hash, lit(_NUM_PIVOTS)))
        .agg(F.min(struct(sample_hash, "node", "shingles")).alias("pivot"))
        .select("region", "blocks", "pivot.node", "pivot.shingles")
        .selectExpr(
            "*", "false AS measured", "explode(sequence(0, blocks - 1)) AS block"
        )
    )
    block_members = members.select("region", "blocks", "node", "shingles").selectExpr(
        "*", "true AS measured", "pmod(xxhash64(node), blocks) AS block"
    )
    schema = (
        "region string, node binary, shingles array<long>, n_shingles long, blocks long, "
        "home long, cells array<long>, linked_pivots array<binary>, core boolean"
    )
    group_keys = ["region", "block"]
    sort_keys = ["measured", "node"]
    return materialize(
        map_groups(
            block_members.union(pivots), group_keys, assign_block, schema, sort_keys
        )
    )


def _with_split_stats(assignments: DataFrame) -> DataFrame:
    """Add ``splits`` (the region is worth splitting) and ``outer_share`` (its non-core fraction)."""
    pair_count_sql = " + ".join(
        f"pow(count_if(array_contains(cells, {i})), 2)" for i in range(_NUM_PIVOTS)
    )
    region_stats = assignments.groupBy("region").agg(
        expr(f"{pair_count_sql} <= {_MAX_SPLIT_RATIO} * pow(count(*), 2) AS splits"),
        expr("count_if(NOT core) / count(*) AS outer_share"),
    )
    return join_lookup(assignments, snapshot(region_stats), ["region"], "inner")


def _block_pair_regions(assignments: DataFrame) -> DataFrame:
    """Build regions that pair each block of non-core members with itself and every other block."""
    block_sql = (
        "IF(core, outers + pmod(xxhash64(node), cores), pmod(xxhash64(node), outers))"
    )
    paired_blocks_sql = "sequence(0, outers + IF(core, 0, cores) - 1)"
    return (
        assignments.where("outer_share > 0")
        .selectExpr("*", "ceil(blocks * outer_share) AS outers")
        .selectExpr("*", "ceil(blocks * (1 - outer_share)) AS cores")
        .selectExpr(
            "*", f"{block_sql} AS block", f"explode({paired_blocks_sql}) AS partner"
        )
        .selectExpr(
            "concat_ws('/', region, least(block, partner), greatest(block, partner)) AS region",
            "node",
            "shingles",
            "block > partner AS guest",
        )
    )


def voronoi_cells(
    distances: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's nearest pivot and a cell membership mask that includes replicas."""
    nearest_pivots = distances.argmin(axis=1)
    max_distance = (
        distances.min(axis=1, keepdims=True) + 2 * float(1 - threshold) + 1e-9
    )
    return nearest_pivots, (distances <= max_distance) & (
        np.arange(distances.shape[1]) <= nearest_pivots[:, None]
    )


class Region:
    """Members that fit in one task, with the connected components found so far."""

    def __init__(self, members: Sequence, rule: MatchRule):
        self.members, self.rule = members, rule
        self.sizes = np.array([len(member.shingles) for member in members])
        self.groups = np.arange(len(members))
        all_shingles = np.concatenate([member.shingles for member in members])
        distinct, codes = np.unique(all_shingles, return_inverse=True)
        self.codes = np.split(codes, self.sizes.cumsum()[:-1])
        self.n_codes = len(distinct)

    def join(self, cell: np.ndarray, is_replica: np.ndarray) -> Iterator[tuple]:
        """Yield links among the members of ``cell``; links between two replicas may be omitted."""
        if is_replica.all() or self._connected(cell):
            return
        if len(cell) > _LEAF_SIZE:
            pivots = np.random.default_rng(len(cell)).choice(
                cell, _NUM_PIVOTS, replace=False
            )
            distances, linked = self.measure(cell, pivots)
            yield from self._record(cell, pivots, linked)
            nearest_pivots, cells = voronoi_cells(distances, self.rule.threshold)
            if (cells.sum(axis=0) ** 2).sum() <= _MAX_SPLIT_RATIO * len(cell) ** 2:
                for pivot, in_cell in enumerate(cells.T):
                    yield from self.join(
                        cell[in_cell], nearest_pivots[in_cell] != pivot
                    )
                return
        for batch in chunk_by_size(
            cell[~is_replica], self.sizes.__getitem__, _MATRIX_CELLS // len(cell)
        ):
            if not self._connected(cell):
                yield from self._record(cell, batch, self.measure(cell, batch)[1])

    def measure(
        self, rows: Sequence[int], columns: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise Jaccard distances and an exact link mask computed with integers."""
        column_codes = sorted_distinct(
            np.concatenate([self.codes[member] for member in columns])
        )
        intersection = np.zeros((len(rows), len(columns)), np.int64)
        batch_size = max(1, _MATRIX_CELLS // len(rows))
        for start in range(0, len(column_codes), batch_size):
            batch = column_codes[start : start + batch_size]
            intersection += (
                self._holds(rows, batch) @ self._holds(columns, batch).T
            ).astype(np.int64)
        union = self.sizes[rows][:, None] + self.sizes[columns] - intersection
        numerator, denominator = self.rule.threshold.as_integer_ratio()
        return 1 - intersection / union, intersection * denominator >= union * numerator

    def _holds(self, members: Sequence[int], codes: np.ndarray) -> np.ndarray:
        """Build a member-by-shingle indicator matrix."""
        column_by_code = np.full(self.n_codes, len(codes))
        column_by_code[codes] = np.arange(len(codes))
        matrix = np.zeros((len(members), len(codes) + 1), np.float32)
        for row, member in zip(matrix, members):
            row[column_by_code[self.codes[member]]] = 1
        return matrix[:, :-1]

    def _record(
        self, rows: np.ndarray, columns: Sequence[int], linked: np.ndarray
    ) -> Iterator:
        for member, is_match in zip(columns, linked.T):
            neighbors = rows[is_match & (self.groups[rows] != self.groups[member])]
            if not self.rule.every_link:
                components, first_indices = np.unique(
                    self.groups[neighbors], return_index=True
                )
                neighbors = neighbors[first_indices]
                self.groups[np.isin(self.groups, components)] = self.groups[member]
            for neighbor in neighbors:
                yield self.members[member].node, self.members[neighbor].node

    def _connected(self, cell: np.ndarray) -> bool:
        return (self.groups[cell] == self.groups[cell[0]]).all()
