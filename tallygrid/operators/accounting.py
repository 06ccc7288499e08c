"""Clean a table and reconcile its row counts in the same scan that writes the output."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    lit,
    max_by,
    struct,
    when,
)

from tallygrid.functions import total
from tallygrid.functions.columns import quoted
from tallygrid.operators.checks import FeedError, observed
from tallygrid.operators.reshape import repartition_by_size
from tallygrid.sources.sinks import write_table

KEPT, REPLACED, COPY = "kept", "replaced", "copy"


@dataclass(frozen=True)
class AuditedTable:
    """A table whose cleaning steps mark rows instead of dropping them.

    A row has the `_feed` that it belongs to and the `_reason` why it goes, or null. It stands for `_rows` input rows,
    of which `_copies` are itself and the rest were replaced by it. The counts ride along to the writing stage and are
    observed there: Spark counts each of its tasks once, but an earlier task again whenever it is recomputed.
    """

    rows: DataFrame
    source: DataFrame
    feeds: Mapping[str, Column]
    scanned: Observation
    reasons: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, feeds: Mapping[str, Column]) -> Self:
        """Start auditing the `feeds` in a table. Each feed is a predicate on columns that will also be written."""
        feed = coalesce(*[when(predicate, name) for name, predicate in feeds.items()])
        audit_columns = {
            "_feed": feed,
            "_reason": lit(None).cast("string"),
            "_rows": lit(1),
            "_copies": lit(1),
        }
        scan_observation = Observation()
        audited_df = (
            df.filter(feed.isNotNull())
            .observe(scan_observation, *_count_rows_per_feed(feeds))
            .withColumns(audit_columns)
        )
        return cls(audited_df, df, feeds, scan_observation)

    def with_rows(self, df: DataFrame) -> Self:
        """Continue the audit with `df`, which holds the same rows with extra columns, e.g. from a lookup join."""
        return replace(self, rows=df)

    def drop_where(
        self, condition: Column, reason: str, with_replaced: bool = False
    ) -> Self:
        """Flag remaining rows matching `condition` with `reason`. `with_replaced` includes the rows they replaced."""
        should_drop = col("_reason").isNull() & condition
        updates = {"_reason": when(should_drop, reason).otherwise(col("_reason"))}
        if with_replaced:
            updates["_copies"] = when(should_drop, col("_rows")).otherwise(
                col("_copies")
            )
        return replace(
            self, rows=self.rows.withColumns(updates), reasons=(*self.reasons, reason)
        )

    def keep_last(
        self,
        keys: Sequence[Column],
        order: str,
        has_copies: bool = False,
        entity: Sequence[str] = (),
    ) -> Self:
        """Deduplicate the remaining rows by `keys` within each feed, keeping the row with the highest `order`.

        With `has_copies`, rows may tie on `order` and are then exact duplicates. Rows are partially aggregated before
        the shuffle, and rows dropped for the same reason collapse into one. Call this at most once per audit.

        `entity` names additional key columns, for tables with few duplicate keys. Rows are then repartitioned by those
        columns first and aggregated per entity, in a single shuffle that a later join on the same columns reuses.
        """
        is_kept = col("_reason").isNull()
        values = struct(
            *map(
                quoted,
                self.rows.drop("_feed", "_reason", "_rows", "_copies", *entity).columns,
            )
        )
        dedup_columns = {"_key": struct(*keys), "_order": col(order), "_values": values}
        df = repartition_by_size(self.rows, *entity) if entity else self.rows
        df = df.withColumns(
            {name: when(is_kept, column) for name, column in dedup_columns.items()}
        )
        # With a single feed, `_feed` is a constant, and grouping by it would make Spark re-sort for each aggregation.
        has_multiple_feeds = len(self.feeds) > 1
        group_keys = [
            *entity,
            *(["_feed"] if has_multiple_feeds else []),
            "_reason",
            "_key",
        ]
        if has_copies:
            duplicate_groups = df.groupBy(*group_keys, "_order")
            df = duplicate_groups.agg(
                first("_values").alias("_values"), F.sum("_rows").alias("_rows")
            )
        deduplicated_df = df.groupBy(*group_keys).agg(
            max_by("_values", "_order").alias("_values"),
            F.sum("_rows").alias("_all"),
            coalesce(max_by("_rows", "_order"), F.sum("_rows")).alias("_copies"),
        )
        feed = "_feed" if has_multiple_feeds else lit(*self.feeds).alias("_feed")
        count_columns = col("_all").alias("_rows"), "_copies"
        return self.with_rows(
            deduplicated_df.select(
                *entity, "_values.*", feed, "_reason", *count_columns
            )
        )

    def write(self, path: str) -> dict[tuple[str, str], int]:
        """Overwrite `path` with the kept rows, using the source's columns. Return row counts by feed and outcome.

        Raises `FeedError` unless, for each feed, the rows scanned equal the rows in the written files plus the rows
        dropped.
        """
        reason = col("_reason")
        copies = col("_copies")
        outcomes = {name: when(reason == name, copies) for name in self.reasons}
        outcomes |= {
            KEPT: reason.isNull().cast("int"),
            COPY: when(reason.isNull(), copies - 1),
        }
        outcomes[REPLACED] = col("_rows") - copies
        metrics = {
            (feed, name): when(col("_feed") == feed, outcomes[name])
            for feed in self.feeds
            for name in outcomes
        }

        write_observation = Observation()
        observed_df = self.rows.observe(
            write_observation,
            *[total(metric).alias("/".join(key)) for key, metric in metrics.items()],
        )
        written_df = write_table(
            observed_df.filter(reason.isNull()).select(
                *map(quoted, self.source.columns)
            ),
            path,
        )
        counts = {
            key: count
            for key, count in zip(metrics, observed(write_observation).values())
            if count
        }

        accounted_counts = (
            written_df.agg(*_count_rows_per_feed(self.feeds)).first().asDict()
        )
        for (feed, outcome), count in counts.items():
            accounted_counts[feed] += count * (outcome != KEPT)
        # A recomputed scan is observed twice, so confirm any mismatch by recounting the source table.
        if observed(self.scanned) != accounted_counts:
            if (
                source_counts := self.source.agg(*_count_rows_per_feed(self.feeds))
                .first()
                .asDict()
            ) != accounted_counts:
                raise FeedError(
                    f"{path}: the feeds have {source_counts} rows, but {accounted_counts} were written or dropped"
                )
        return counts


def _count_rows_per_feed(feeds: Mapping[str, Column]) -> list[Column]:
    return [count_if(predicate).alias(name) for name, predicate in feeds.items()]
