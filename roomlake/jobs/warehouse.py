"""Storage layer for job inputs and outputs."""

import json
import logging
from collections.abc import Callable
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlake.schemas import (
    LABEL_SCHEMA,
    LISTING_A_SCHEMA,
    LISTING_B_SCHEMA,
    SNAPSHOT_B,
)
from roomlake.session import materialize, new_scratch_dir
from roomlake.sources.inputs import (
    input_versions,
    get_latest_day,
    filter_by_day,
    read_input,
)
from roomlake.sources.paths import StoragePath
from roomlake.sources.tables import VersionedOutput, PartitionedTable, Table, publish

log = logging.getLogger(__name__)

_REPORT_FILE = "report.json"


class LabelOrigin(StrEnum):
    """The job that appended a label batch. Within a day, platform A's batches sort first."""

    SYNC_A = "a"
    # These labels become visible only once the listing table for their date is published.
    CATCH_UP_A = "a-with-listings"
    SNAPSHOT_B = "b"


class Warehouse:
    """The input tables in ``data_dir``, overlaid with job outputs published under ``output_dir``.

    The input directory is read-only. Its listings, snapshots and labels are the initial state
    and are never copied. Omitting ``output_dir`` starts a dry run, which writes to a new scratch
    directory and does not register temp views.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.root = StoragePath(spark, output_dir or new_scratch_dir(spark))
        self._is_trial = output_dir is None
        self._labels = PartitionedTable(self.root / "closed_status", "run")

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def input_versions(self, name: str) -> dict[date, str]:
        return input_versions(self.spark, self.data_dir, name)

    def table(self, name: str) -> Table:
        """Return a table that is fully overwritten on each write."""
        return Table(self.root / name)

    def refresh(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, updating its temp view only after the write succeeds."""
        return self.name(name, self.table(name).replace(df))

    def name(self, name: str, df: DataFrame) -> DataFrame:
        """Register stored data as a temp view, unless this is a dry run."""
        if not self._is_trial:
            df.createOrReplaceTempView(name)
        return df

    def by_day(self, name: str) -> PartitionedTable:
        """Return a table partitioned by run date."""
        return PartitionedTable(self.root / name)

    def output(self, name: str) -> VersionedOutput:
        """Return a versioned output, such as an export, model or report."""
        return VersionedOutput(self.root / name)

    def listings_a(self, before: date | None = None) -> DataFrame:
        """Read platform A's listings as of the latest run, or the latest run before a date."""
        partitions = self.by_day("a_listings")
        day = partitions.last_key(before)
        return (
            partitions[day].read(LISTING_A_SCHEMA) if day else self.input("a_listings")
        )

    def snapshots_b(self) -> DataFrame:
        """Read all platform B snapshots. Ingested partitions override inputs for the same date."""
        input_df = self.input("b_snapshots")
        ingested = self.by_day("b_snapshots")
        if not (days := [date.fromisoformat(key) for key in ingested.keys()]):
            return input_df
        return input_df.filter(~F.col("ds").isin(days)).unionByName(
            ingested.read(SNAPSHOT_B, days)
        )

    def snapshot_b(self, day: date | None) -> DataFrame:
        """Read platform B's snapshot for one date. The result may be empty."""
        ingested = self.by_day("b_snapshots")[day]
        if ingested.exists():
            return ingested.read(SNAPSHOT_B)
        return filter_by_day(self.input("b_snapshots"), day)

    def snapshot_versions_b(self) -> dict[date, str]:
        """Map each platform B snapshot date to a version that changes whenever its data does."""
        ingested = self.by_day("b_snapshots")
        versions = {
            date.fromisoformat(key): ingested[key].version() for key in ingested.keys()
        }
        return self.input_versions("b_snapshots") | versions

    def newest_day_b(self, as_of: date | None = None) -> date | None:
        """Return platform B's latest input or ingested date, on or before ``as_of`` if given."""
        ingested_key = self.by_day("b_snapshots").last_key(
            as_of and as_of + timedelta(days=1)
        )
        input_day = get_latest_day(self.spark, self.data_dir, "b_snapshots", as_of)
        return max(
            filter(
                None, [input_day, ingested_key and date.fromisoformat(ingested_key)]
            ),
            default=None,
        )

    def latest_snapshot_b(self, as_of: date | None = None) -> DataFrame:
        """Read platform B's current listings, optionally as of a given date."""
        return self.snapshot_b(self.newest_day_b(as_of)).select(LISTING_B_SCHEMA.names)

    def labels(self, before: tuple[date, LabelOrigin] | None = None) -> DataFrame:
        """Read the label table, optionally as it was before a given (date, origin) batch.

        The point-in-time read prevents a rerun from seeing its own labels or later ones.
        """
        batch_keys = self._label_keys(before)
        input_df = self.input("closed_status")
        return (
            input_df.unionByName(self._labels.read(LABEL_SCHEMA, batch_keys))
            if batch_keys
            else input_df
        )

    def label_versions(self, before: tuple[date, LabelOrigin]) -> list[str | None]:
        """Return the versions of the appended partitions that ``labels`` reads."""
        return [self._labels[key].version() for key in self._label_keys(before)]

    def appended_labels_a(self, days: list[date]) -> DataFrame:
        """Read the labels appended by platform A's syncs for the given dates."""
        key_prefixes = tuple(_label_batch_key(day, LabelOrigin.SYNC_A) for day in days)
        return self._labels.read(
            LABEL_SCHEMA,
            [key for key in self._label_keys() if key.startswith(key_prefixes)],
        )

    def label_part(self, day: date, origin: LabelOrigin) -> Table:
        return self._labels[_label_batch_key(day, origin)]

    def append_labels(
        self, labels: DataFrame, day: date, origin: LabelOrigin
    ) -> DataFrame:
        """Append a job's daily labels idempotently, overwriting any from a previous attempt."""
        partition = self.label_part(day, origin)
        labels = materialize(labels)
        if labels.isEmpty() and not partition.exists():
            return labels
        return partition.replace(labels)

    def report(self, name: str, values: dict) -> None:
        """Log run metrics or metadata and save them as JSON under ``run_reports/<name>``."""
        payload = json.dumps(values, ensure_ascii=False, default=str)
        log.info("%s: %s", name, payload)
        version = self.output(f"run_reports/{name}").new_version()
        (version / _REPORT_FILE).create(payload)
        publish(version)

    def read_report(self, name: str) -> dict | None:
        version = self.output(f"run_reports/{name}").current()
        return json.loads((version / _REPORT_FILE).read_text()) if version else None

    def versions(self, *names: str) -> list[str | None]:
        return [self.output(name).version() for name in names]

    def once(
        self,
        run_date: date,
        stage: str,
        action: Callable[[], dict],
        get_input_versions: Callable[[], list] | None = None,
    ) -> dict:
        """Run a stage unless it has already completed for the run date, and return its metrics.

        A completed stage reruns if its input versions differ from those recorded at completion.
        """
        marker_name = f"stages/{run_date}/{self._attempt(run_date)}/{stage}"
        marker = self.read_report(marker_name) or {}
        if (
            "figures" not in marker
            or get_input_versions
            and marker["inputs"] != get_input_versions()
        ):
            marker = {
                "figures": action(),
                "inputs": get_input_versions and get_input_versions(),
            }
            self.report(marker_name, marker)
        return marker["figures"]

    def reopen(self, run_date: date) -> None:
        """Invalidate a date's stage markers to force a full rerun, e.g. after its files change."""
        self.report(
            f"stages/{run_date}/attempt", {"number": self._attempt(run_date) + 1}
        )

    def _attempt(self, run_date: date) -> int:
        attempt_report = self.read_report(f"stages/{run_date}/attempt")
        return attempt_report["number"] if attempt_report else 1

    def _label_keys(self, before: tuple[date, LabelOrigin] | None = None) -> list[str]:
        """Return the keys of the visible label partitions, at most one per date and platform."""
        sync_watermark = self.by_day("a_listings").last_key() or ""
        visible_keys = {}
        for key in self._labels.keys():
            day, _, origin = key.partition("_")
            is_at_or_after_cutoff = before is not None and key >= _label_batch_key(
                *before
            )
            is_pending = origin == LabelOrigin.CATCH_UP_A and day > sync_watermark
            if not is_at_or_after_cutoff and not is_pending:
                visible_keys[day, origin == LabelOrigin.SNAPSHOT_B] = key
        return list(visible_keys.values())


def _label_batch_key(day: date, origin: LabelOrigin) -> str:
    return f"{day}_{origin}"
