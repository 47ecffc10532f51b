"""Publish multiple datasets atomically, so readers never see a partial run.

Each run writes to its own folder, ``run=<id>/dataset=<name>``, then adds a small numbered commit file to
``_commits``. Readers use the highest-numbered commit. A rerun therefore replaces everything at once, including
stale datasets, a failed run has no visible effect, and no file ever has to be deleted or overwritten.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from hearthroll.functions.sql import with_columns, literal
from hearthroll.scale.parallel import run_concurrently
from hearthroll.scale.scratch import new_scratch_path
from hearthroll.storage import Location

_DATE_PREFIX = "report_date="


@dataclass(frozen=True)
class Dataset:
    """A DataFrame to publish and its storage settings. The options apply to both writes and reads."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def writer(
        self, df: DataFrame, outer_partitions: Sequence[str] = ()
    ) -> DataFrameWriter:
        """Return a writer for ``df`` with this dataset's format, options and partitioning."""
        return (
            df.write.format(self.format)
            .options(**self.options)
            .partitionBy(*outer_partitions, *self.partition_by)
        )

    def describe(self, run_id: str) -> dict:
        """Return the metadata needed to read the dataset back."""
        schema = self.rows.schema.jsonValue()
        return {
            "run": run_id,
            "format": self.format,
            "options": dict(self.options),
            "schema": schema,
        }


class Publication:
    """The latest committed state of an output folder. Concurrent writers are not supported.

    Attributes:
        notes: Metadata recorded by the latest run; empty if nothing has been published yet.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        commits = [
            name
            for name in Location(spark, f"{folder}/_commits").children()
            if name.endswith(".json")
        ]
        latest_commit = (
            json.loads(Location(spark, f"{folder}/_commits/{commits[-1]}").read_text())
            if commits
            else {}
        )
        self._number = latest_commit.get("number", 0)
        self._datasets = latest_commit.get("datasets", {})
        self.notes = latest_commit.get("notes", {})

    @classmethod
    def of_date(
        cls, spark: SparkSession, root: str, report_date: date
    ) -> "Publication":
        """Return the publication for a report date under an output root."""
        return cls(spark, f"{root}/{_DATE_PREFIX}{report_date.isoformat()}")

    @property
    def names(self) -> list[str]:
        """The names of the published datasets."""
        return list(self._datasets)

    def path(self, name: str) -> str:
        """Return the folder of a published dataset. It contains plain files that any tool can read."""
        return self._path(self._datasets[name]["run"], name)

    def read(self, name: str) -> DataFrame:
        """Read a published dataset."""
        return self._reader(name).load(self.path(name))

    def publish(
        self,
        datasets: Mapping[str, Dataset | DataFrame],
        keep: Iterable[str] = (),
        **notes: object,
    ) -> None:
        """Write the datasets concurrently and commit them, retaining only the existing datasets named in ``keep``."""
        run_id = _new_run_id()
        datasets = _as_datasets(datasets)
        writes = [
            partial(dataset.writer(dataset.rows).save, self._path(run_id, name))
            for name, dataset in datasets.items()
        ]
        run_concurrently(self.spark, writes)
        metadata = {
            name: dataset.describe(run_id) for name, dataset in datasets.items()
        }
        self._commit({name: self._datasets[name] for name in keep} | metadata, notes)

    def superseded_runs(self) -> list[str]:
        """List the folders of earlier runs that the latest commit does not reference, for a retention job to expire."""
        current_runs = {
            f"run={metadata['run']}" for metadata in self._datasets.values()
        }
        runs = (
            name
            for name in Location(self.spark, self.folder).children()
            if name.startswith("run=")
        )
        return [
            f"{self.folder}/{name}"
            for name in runs
            if name not in current_runs and name < max(current_runs, default="")
        ]

    def _path(self, run_id: str, name: str) -> str:
        return f"{self.folder}/run={run_id}/dataset={name}"

    def _reader(self, name: str, *outer_partitions: StructField) -> DataFrameReader:
        metadata = self._datasets[name]
        schema = StructType(
            [*StructType.fromJson(metadata["schema"]), *outer_partitions]
        )
        return (
            self.spark.read.format(metadata["format"])
            .options(**metadata["options"])
            .schema(schema)
        )

    def _commit(self, datasets: dict, notes: Mapping[str, object]) -> None:
        commit_no = self._number + 1
        commit_json = json.dumps(
            {"number": commit_no, "notes": notes, "datasets": datasets}
        )
        Location(
            self.spark, f"{self.folder}/_commits/{commit_no:010d}.json"
        ).create_text(commit_json)
        self._number, self._datasets, self.notes = commit_no, datasets, dict(notes)


def publish(folder: str | None, **datasets: Dataset | DataFrame) -> Publication:
    """Replace a folder's published contents with these datasets. If no folder is given, use a new scratch path."""
    spark = next(iter(_as_datasets(datasets).values())).rows.sparkSession
    publication = Publication(
        spark, folder or new_scratch_path(spark, "-".join(datasets))
    )
    publication.publish(datasets)
    return publication


def publish_dates(
    spark: SparkSession,
    root: str,
    datasets: Mapping[str, Dataset | DataFrame],
    notes: Mapping[date, Mapping[str, object]],
) -> None:
    """Publish all dates in ``notes`` with a single write per dataset. Other dates are unchanged.

    Each dataset must have an ``export_date`` column, which becomes the ``report_date`` partition.
    """
    run_id = _new_run_id()
    metadata = {}
    for name, dataset in _as_datasets(datasets).items():
        dated_df = dataset.rows.withColumnRenamed("export_date", "report_date")
        output_df = with_columns(dated_df, run=literal(run_id), dataset=literal(name))
        dataset.writer(output_df, ["report_date", "run", "dataset"]).mode(
            "append"
        ).save(root)
        metadata[name] = dataset.describe(run_id) | {
            "schema": dataset.rows.drop("export_date").schema.jsonValue()
        }

    for report_date in notes:
        publication = Publication.of_date(spark, root, report_date)
        for name in metadata:
            Location(spark, publication._path(run_id, name)).create_folder()
        publication._commit(metadata, notes[report_date])


def published_dates(spark: SparkSession, root: str) -> dict[date, Publication]:
    """Return the committed publications under an output root, keyed by report date."""
    folders = (
        name
        for name in Location(spark, root).children()
        if name.startswith(_DATE_PREFIX)
    )
    days = (date.fromisoformat(name.removeprefix(_DATE_PREFIX)) for name in folders)
    return {
        day: publication
        for day in days
        if (publication := Publication.of_date(spark, root, day)).names
    }


def read_dates(
    root: str, publications: Mapping[date, Publication], name: str
) -> DataFrame:
    """Read a dataset across one or more `published_dates` in a single scan, with the date as ``export_date``."""
    reader = publications[max(publications)]._reader(
        name, StructField("report_date", DateType())
    )
    df = reader.option("basePath", root).load(
        [publication.path(name) for publication in publications.values()]
    )
    return df.withColumnRenamed("report_date", "export_date").drop("run", "dataset")


def _new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def _as_datasets(datasets: Mapping[str, Dataset | DataFrame]) -> dict[str, Dataset]:
    return {
        name: data if isinstance(data, Dataset) else Dataset(data)
        for name, data in datasets.items()
    }
