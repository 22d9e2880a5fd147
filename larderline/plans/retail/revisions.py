"""Apply revisions (upserts and deletes) to maintain current turnover, its summary and its history.

The latest released revision of each key wins, regardless of arrival order or duplicate delivery.
"""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from larderline.concurrency import run_concurrently
from larderline.functions.numbers import percent_change
from larderline.operators.batches import split_by_arrival
from larderline.operators.expectations import passes, get_rejected_rows
from larderline.operators.joins import semi_join_null_safe
from larderline.operators.latest import latest_per_key
from larderline.operators.ordered_groups import OrderedGroups
from larderline.plans.medallion import gold
from larderline.plans.retail.clean import (
    KEY_COLUMNS,
    KEY_RULES,
    SERIES_COLUMNS,
    parsed_columns,
    read_clean_turnover,
)
from larderline.sources.archive import read_table
from larderline.storage.keyed import BUCKET, KeyedTable, PartitionLayout
from larderline.storage.scratch import Snapshot, materialize, snapshot
from larderline.storage.warehouse import BATCH, Table, Warehouse

CURRENT_TURNOVER = Table(
    "retail_current",
    "Turnover per region, industry and month, with all revisions applied",
)
CURRENT_SUMMARY = Table(
    "retail_current_summary",
    "Revised turnover with 3- and 12-month averages and yearly growth",
)
TURNOVER_HISTORY = Table(
    "retail_history", "Every published version of each turnover figure"
)
ACCEPTED_REVISIONS = Table(
    "accepted_revisions",
    "Valid revisions; a null turnover is a delete",
    partition_column=BUCKET,
)
REJECTED_REVISIONS = Table(
    "rejected_revisions",
    "Revisions as received, with the rules they broke",
    partition_column=BATCH,
)

REVISION_RULES = {
    **KEY_RULES,
    "valid_change_kind": "change_kind IN ('upsert', 'delete')",
    "valid_turnover": "change_kind != 'upsert' OR turnover >= 0",
}
RELEASE_ORDER = ("released_at", "revision_id")
_TURNOVER_SCHEMA = "region string, industry string, month date, turnover double"
_YEAR_SERIES_LAYOUT = PartitionLayout(hashed=SERIES_COLUMNS, period="year(month)")


def get_accepted_revisions(revisions: DataFrame) -> DataFrame:
    """Parse, validate and deduplicate revisions. A null ``turnover`` marks a delete."""
    valid_revisions = revisions.withColumns(parsed_columns()).where(
        passes(REVISION_RULES)
    )
    turnover_expr = "IF(change_kind = 'upsert', turnover, NULL) AS turnover"
    return valid_revisions.selectExpr(
        *KEY_COLUMNS, turnover_expr, *RELEASE_ORDER
    ).distinct()


def get_rejected_revisions(revisions: DataFrame) -> DataFrame:
    """Return the invalid revisions as received, with their ``broken_rules``."""
    return get_rejected_rows(
        revisions.withColumns(parsed_columns()), REVISION_RULES, revisions.columns
    )


class RevisedTurnover:
    """The current turnover table, updated incrementally from batches of revisions.

    Accepted revisions are logged, and the keys affected by a batch are recomputed from the log.
    A late-arriving older revision therefore cannot override a newer upsert or delete, and applying
    a batch is idempotent. The table and log are partitioned by year and series, and a batch reads
    and rewrites only the affected partitions. All three table names start with ``prefix``.
    """

    def __init__(self, warehouse: Warehouse, prefix: str = ""):
        self._warehouse = warehouse
        current_table, self._accepted, self._rejected = (
            replace(table, name=prefix + table.name)
            for table in (CURRENT_TURNOVER, ACCEPTED_REVISIONS, REJECTED_REVISIONS)
        )
        schema = f"{_TURNOVER_SCHEMA}, revision_id bigint, revisions_seen bigint"
        self._figures = KeyedTable(
            warehouse, current_table, schema, KEY_COLUMNS, _YEAR_SERIES_LAYOUT
        )

    @property
    def has_been_revised(self) -> bool:
        return self._warehouse.exists(self._accepted)

    def start_from(self, clean: DataFrame) -> None:
        """Truncate the revision tables and load ``clean`` as the initial, unrevised turnover."""
        self._warehouse.truncate(self._accepted)
        self._warehouse.truncate(self._rejected)
        revision_defaults = ("bigint(NULL) AS revision_id", "0L AS revisions_seen")
        self._figures.load(
            clean.selectExpr(*KEY_COLUMNS, "turnover", *revision_defaults)
        )

    def read(self) -> DataFrame:
        """Read current turnover with the applied ``revision_id`` and ``revisions_seen`` count."""
        return self._figures.read()

    def read_beside(self, changes: DataFrame) -> DataFrame:
        """Read a subset of the table that includes all rows of every series in ``changes``."""
        return self._figures.read_beside(changes)

    def apply(self, revisions: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch, quarantine its invalid rows and return the accepted revisions."""
        changes = get_accepted_revisions(revisions)
        _, merged = run_concurrently(
            self._warehouse.spark,
            lambda: self._warehouse.append(
                self._rejected, get_rejected_revisions(revisions), batch_id
            ),
            lambda: self._figures.refresh_from_log(
                self._accepted, changes, batch_id, self._decide
            ),
        )
        return merged

    @staticmethod
    def _decide(revision_log: DataFrame) -> DataFrame:
        latest = latest_per_key(
            revision_log.distinct(),
            KEY_COLUMNS,
            RELEASE_ORDER,
            revisions_seen=count("*"),
        )
        return latest.where("turnover IS NOT NULL").drop("released_at")


class RevisedSummary:
    """Stored rolling averages and growth that are recomputed only for the series that changed."""

    def __init__(self, warehouse: Warehouse):
        measures_schema = (
            "turnover_3m_avg double, turnover_12m_avg double, yoy_growth_pct double"
        )
        schema = f"{_TURNOVER_SCHEMA}, {measures_schema}"
        self._rows = KeyedTable(
            warehouse, CURRENT_SUMMARY, schema, KEY_COLUMNS, _YEAR_SERIES_LAYOUT
        )

    def read(self) -> DataFrame:
        return self._rows.read()

    def rebuild(self, turnover: DataFrame) -> None:
        """Rebuild the full summary. ``turnover`` is counted first, so it should be materialized."""
        self._rows.overwrite(
            self._summarise(self._by_series(turnover)).drop("frame_start")
        )

    def refresh(self, turnover: DataFrame, changes: DataFrame) -> None:
        """Recompute the summary of each series in ``changes`` from the revised ``turnover``.

        Only rows whose window frames include a changed month are rewritten.
        """
        changed_months = snapshot(
            changes.groupBy(*SERIES_COLUMNS).agg(collect_set("month").alias("changed"))
        )
        if changed_months.fits_broadcast:
            revised_series = self._by_series(
                turnover.join(changed_months.for_join(), list(SERIES_COLUMNS))
            )
        else:
            revised_series = self._by_series(turnover).join(
                changed_months.for_join(), list(SERIES_COLUMNS)
            )
        in_frame_predicate = "one -> one BETWEEN coalesce(frame_start, one) AND month"
        affected_rows = materialize(
            self._summarise(revised_series, "changed")
            .where(f"exists(changed, {in_frame_predicate})")
            .drop("changed", "frame_start")
        )
        rewrite_scope = self._rows.touched_by(
            affected_rows.select(*KEY_COLUMNS).union(changes.select(*KEY_COLUMNS))
        )
        self._rows.rewrite(rewrite_scope, affected_rows)

    def _by_series(self, turnover: DataFrame) -> DataFrame:
        """Repartition by series so that the join, windows and write share one shuffle.

        A series has at most one row per month, which bounds its size.
        """
        return turnover.repartition(
            self._rows.tasks_for(turnover.count()), *SERIES_COLUMNS
        )

    @staticmethod
    def _summarise(turnover: DataFrame, *extra_columns: str) -> DataFrame:
        series_window = Window.partitionBy(*SERIES_COLUMNS).orderBy("month")
        measures = gold.turnover_measures("turnover", series_window)
        measures["frame_start"] = lag("month", gold.MONTHS_PER_YEAR).over(series_window)
        summary = turnover.select(*KEY_COLUMNS, "turnover", *extra_columns).withColumns(
            measures
        )
        return gold.round_measures(summary, *gold.TURNOVER_MEASURES)


def build_version_history(clean: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every published version, with its number and validity interval.

    Most keys have only their original version, so only revised keys are sorted.
    """
    changes = materialize(get_accepted_revisions(revisions))
    changed_keys = _snapshot_changed_keys(changes)
    unrevised = clean.join(changed_keys.for_join(), list(KEY_COLUMNS), "left_anti")
    numbered_versions = (
        OrderedGroups.of(
            materialize(_get_versions_for_keys(clean, changes, changed_keys)),
            KEY_COLUMNS,
            RELEASE_ORDER,
        )
        .with_neighbours(
            lambda window: {"valid_to": lead("released_at").over(window)}, after=1
        )
        .with_running("version", F.sum, lit(1))
    )
    versions = numbered_versions.rows().unionByName(unrevised, allowMissingColumns=True)
    return versions.selectExpr(
        *KEY_COLUMNS,
        "coalesce(int(version), 1) AS version",
        "turnover",
        "revision_id",
        "released_at AS valid_from",
        "valid_to",
    )


def diff_releases(
    clean: DataFrame, revisions: DataFrame, old_cutoff: datetime, new_cutoff: datetime
) -> DataFrame:
    """Diff turnover as published before ``old_cutoff`` and as published before ``new_cutoff``."""
    changes = get_accepted_revisions(revisions)
    changed_keys = _snapshot_changed_keys(
        changes.where(col("released_at").between(*sorted([old_cutoff, new_cutoff])))
    )
    version_struct = struct(*RELEASE_ORDER, "turnover")
    as_of_columns = [
        F.max(
            when(isnull("released_at") | (col("released_at") < cutoff), version_struct)
        )
        .getField("turnover")
        .alias(name)
        for name, cutoff in (("old_turnover", old_cutoff), ("new_turnover", new_cutoff))
    ]
    versions = _get_versions_for_keys(
        clean, semi_join_null_safe(changes, changed_keys, KEY_COLUMNS), changed_keys
    )
    comparison = versions.groupBy(*KEY_COLUMNS).agg(*as_of_columns)
    return comparison.where("old_turnover IS DISTINCT FROM new_turnover").selectExpr(
        *KEY_COLUMNS,
        """CASE WHEN old_turnover IS NULL THEN 'added' WHEN new_turnover IS NULL THEN 'removed'
                ELSE 'changed' END AS change""",
        "old_turnover",
        "new_turnover",
    )


def compute_release_effects(clean: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count inserts, deletes, increases and decreases per release, with the mean percent change.

    Each revision is compared with the previous version. Only revised keys are sorted.
    """
    changes = materialize(get_accepted_revisions(revisions))
    versions = materialize(
        _get_versions_for_keys(clean, changes, _snapshot_changed_keys(changes))
    )
    with_previous = OrderedGroups.of(
        versions, KEY_COLUMNS, RELEASE_ORDER
    ).with_neighbours(lambda window: {"before": lag("turnover").over(window)}, before=1)
    change_pct = percent_change(col("turnover"), col("before"))
    return (
        with_previous.rows()
        .where("released_at IS NOT NULL")
        .groupBy("released_at")
        .agg(
            expr("count(*) AS revisions"),
            expr("count_if(before IS NULL AND turnover IS NOT NULL) AS added"),
            expr("count_if(before IS NOT NULL AND turnover IS NULL) AS withdrawn"),
            expr("count_if(turnover > before) AS raised"),
            expr("count_if(turnover < before) AS lowered"),
            avg(change_pct).alias("mean_change_pct"),
            avg(F.abs(change_pct)).alias("mean_absolute_change_pct"),
        )
    )


def retail_revision_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    upstream: Warehouse | None = None,
) -> DataFrame:
    """Load clean turnover, merge revisions in two batches by arrival time, and return the result."""
    warehouse = warehouse or Warehouse.scratch(spark)
    clean, revisions = _read_inputs(spark, data_dir, upstream)
    turnover = RevisedTurnover(warehouse)
    turnover.start_from(clean)
    for batch_id, batch in enumerate(
        split_by_arrival(revisions, unix_micros("received_at"), 2)
    ):
        turnover.apply(batch, batch_id)
    return turnover.read().drop("revisions_seen")


def retail_summary_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    upstream: Warehouse | None = None,
) -> DataFrame:
    """Store a summary of clean turnover, then refresh only the series that were revised."""
    warehouse = warehouse or Warehouse.scratch(spark)
    clean, revisions = _read_inputs(spark, data_dir, upstream)
    turnover = RevisedTurnover(warehouse)
    summary = RevisedSummary(warehouse)
    turnover.start_from(clean)
    summary.rebuild(turnover.read())
    changes = turnover.apply(revisions, batch_id=0)
    summary.refresh(turnover.read_beside(changes), changes)
    return summary.read()


def retail_revision_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    upstream: Warehouse | None = None,
) -> DataFrame:
    """Store every published version of each observation with its validity interval."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace(
        TURNOVER_HISTORY,
        build_version_history(*_read_inputs(spark, data_dir, upstream)),
    )


def retail_release_diff(
    spark: SparkSession,
    data_dir: str,
    old_cutoff: datetime = datetime(2026, 2, 1, tzinfo=UTC),
    new_cutoff: datetime = datetime(2026, 5, 1, tzinfo=UTC),
    upstream: Warehouse | None = None,
) -> DataFrame:
    """Return the observations added, removed or changed between two publication cutoffs."""
    return diff_releases(
        *_read_inputs(spark, data_dir, upstream), old_cutoff, new_cutoff
    )


def retail_release_effects(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Measure revision size and direction per release, to assess how reliable initial values are."""
    return compute_release_effects(*_read_inputs(spark, data_dir, upstream))


def _read_inputs(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> tuple[DataFrame, DataFrame]:
    clean = read_clean_turnover(spark, data_dir, upstream)
    return clean, read_table(spark, data_dir, "retail_revisions")


def _snapshot_changed_keys(changes: DataFrame) -> Snapshot:
    return snapshot(changes.select(*KEY_COLUMNS).distinct())


def _get_versions_for_keys(
    clean: DataFrame, changes: DataFrame, keys: Snapshot
) -> DataFrame:
    """Union ``changes`` with the original rows for ``keys``, whose null release time sorts first."""
    originals = clean.join(keys.for_join(), list(KEY_COLUMNS), "left_semi")
    return originals.unionByName(changes, allowMissingColumns=True)
