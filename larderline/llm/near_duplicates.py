"""Near-duplicate detection using an exact similarity join on word shingle sets.

Documents with identical sets share one node. Candidate nodes are assigned to the regions of their
pivots (``shingles``), which are then partitioned and joined recursively (``metric_join``).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from larderline.llm.corpus import text_bytes, text_hash, with_group_aggregates
from larderline.llm.hashing import Commonness
from larderline.llm.metric_join import MatchRule, join_regions
from larderline.llm.shingles import (
    PrefixFilter,
    compute_set_metadata,
    build_candidate_regions,
    set_digest,
    short_digest,
    build_shingle_set,
)
from larderline.llm.tasks import map_rows, share
from larderline.operators.graph import connected_components
from larderline.operators.joins import join_lookup, semi_join_null_safe
from larderline.operators.latest import latest_per_key
from larderline.storage.scratch import materialize, materialize_from, snapshot


@dataclass(frozen=True)
class SimilarityJoinResult:
    """The mapping from documents to shingle sets, and the links between similar sets.

    ``members`` has one row per document with ``doc_id``, ``text_hash``, ``n_shingles`` and the
    ``node`` id of its set (null if the set is empty). ``links`` has node pairs ``a`` and ``b``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    every_link: bool = True,
    task_shingles: int = 1 << 19,
) -> SimilarityJoinResult:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit
    hash. A text shorter than ``width`` words is a single shingle. If ``every_link`` is false, the
    links only preserve the connected components, which avoids expanding a large cluster of near
    duplicates into all pairs. ``task_shingles`` limits work per task without affecting components.

    Texts that are null or have no words are never linked. Long texts are not truncated, and the
    threshold is inclusive. Duplicate rows and rows with null ids are preserved, other columns are
    ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    frequencies = Commonness.estimate(docs, lambda data: build_shingle_set(data, width))
    prefix_filter_bc = share(
        docs.sparkSession, PrefixFilter(width, exact_threshold, frequencies)
    )

    def build_candidates(rows: Iterator) -> Iterator[tuple]:
        prefix_filter = prefix_filter_bc.value
        seen = set()
        for row in rows:
            shingles = build_shingle_set(row.data, width)
            if (node := set_digest(shingles)) not in seen:
                seen.add(node)
                sizes = len(shingles), prefix_filter.overlap(len(shingles))
                yield node, short_digest(node), *sizes, prefix_filter.of(
                    shingles
                ), shingles.view(np.int64)

    texts = docs.select(
        col("doc_id").cast("long"), text_hash(), text_bytes().alias("data")
    )
    members = materialize(compute_set_metadata(texts, prefix_filter_bc))
    candidate_docs = members.where("may_link AND node IS NOT NULL").select(
        "node", "doc_id", "text_hash"
    )
    representatives = snapshot(
        latest_per_key(candidate_docs, ["node"], ["doc_id", "text_hash"]).drop("node")
    )
    candidates = materialize(
        map_rows(
            semi_join_null_safe(texts, representatives, ["doc_id", "text_hash"]),
            build_candidates,
            "node binary, lot long, n_shingles long, overlap long, "
            "prefix array<long>, shingles array<long>",
        )
    )
    nodes = candidates.select("lot", "node", "n_shingles").repartition("lot").distinct()
    regions = materialize(
        build_candidate_regions(candidates).join(nodes.hint("merge"), "lot").drop("lot")
    )
    links = join_regions(
        regions, candidates, MatchRule(exact_threshold, every_link), task_shingles
    )
    return SimilarityJoinResult(
        members.select("doc_id", "text_hash", "n_shingles", "node"), links
    )


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    task_shingles: int = 1 << 19,
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash``, ``n_shingles`` and near-duplicate group.

    Groups are the connected components of ``jaccard_join``, with the same edge case handling.
    ``component_id`` is the group's smallest id (null only if all ids are null) and ``group_size``
    is its row count. ``first`` flags the document with that id, including its duplicate rows; ties
    are broken by the smallest text hash.
    """

    def assign_components() -> DataFrame:
        join_result = jaccard_join(
            docs, width, threshold, every_link=False, task_shingles=task_shingles
        )
        return join_lookup(
            join_result.members,
            snapshot(connected_components(join_result.links)),
            ["node"],
        )

    doc_key = expr("struct(doc_id IS NULL AS unnamed, doc_id, text_hash)")
    labelled_docs = materialize_from(assign_components).withColumns(
        {
            "component": coalesce("component", "node"),
            "alone": when(isnull("node"), doc_key),
        }
    )
    grouped_docs = with_group_aggregates(
        labelled_docs,
        ["component", "alone"],
        "doc_id",
        least=F.min(doc_key),
        size=count("node"),
    )
    return grouped_docs.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        col("least.doc_id").alias("component_id"),
        greatest("size", lit(1)).alias("group_size"),
        (col("least") == doc_key).alias("first"),
    )
