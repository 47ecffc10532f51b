"""Discover and select the input files for a run.

A drop is one agency's input for one run: five folders of manually uploaded files, which may include lock files,
duplicates and unrelated files. Selection is based on file names only.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthroll import schema
from hearthroll.errors import InputError
from hearthroll.functions.sql import (
    with_columns,
    literal,
    literals,
    aggregate_by,
    union_all,
)
from hearthroll.scale.joins import fits_broadcast, lookup_join
from hearthroll.scale.parallel import task_count
from hearthroll.scale.scratch import materialize
from hearthroll.schema import Field
from hearthroll.sources.listing import list_files
from hearthroll.storage import Location


class FolderSpec(NamedTuple):
    """Schema and file selection rules for one folder of a drop.

    Attributes:
        fields: The columns expected in the folder's file.
        essential: Whether the folder is required to process the drop.
        file_name: The required file name, or None to accept any workbook.
        takes_first: Whether to read the first of multiple candidates instead of skipping them all.
    """

    fields: tuple[Field, ...]
    essential: bool = False
    file_name: str | None = None
    takes_first: bool = False


DROP_FOLDERS = {
    "enrollments": FolderSpec(schema.ENROLLMENT_FIELDS, essential=True),
    "referrals": FolderSpec(schema.REFERRAL_FIELDS, essential=True),
    "roster": FolderSpec(schema.ROSTER_FIELDS, takes_first=True),
    "masks": FolderSpec(schema.MASK_FIELDS, file_name="rules.xlsx"),
    "routes": FolderSpec(schema.ROUTE_FIELDS, file_name="rules.csv"),
}
REQUIRED_FOLDERS = tuple(name for name, spec in DROP_FOLDERS.items() if spec.essential)

IS_WORKBOOK = "endswith(file_name, '.xlsx')"
_IS_LOCK_OR_HIDDEN = (
    f"(startswith(file_name, {literal('~$')}) OR startswith(file_name, '.'))"
)


def case_by_folder(values: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that maps the ``folder`` column to the given values."""
    branches = " ".join(
        f"WHEN {literal(folder)} THEN {value}" for folder, value in values.items()
    )
    return f"(CASE folder {branches} ELSE {otherwise} END)"


def _candidate_condition(spec: FolderSpec) -> str:
    if spec.file_name:
        return f"file_name = {literal(spec.file_name)}"
    return f"{IS_WORKBOOK} AND NOT {_IS_LOCK_OR_HIDDEN}"


IS_CANDIDATE = case_by_folder(
    {name: _candidate_condition(spec) for name, spec in DROP_FOLDERS.items()}, "false"
)


def list_drop_folders(spark: SparkSession, root: str) -> DataFrame:
    """Lazily list the files at ``<root>/<drop>/<folder>/<file>``. Each evaluation lists the folders again.

    Rows carry a ``file_uri`` and ``size_bytes`` instead of the file contents. A numeric drop folder name is used as
    the drop id; any other name is hashed. Replacing a file gives it a new ``file_id``.
    """
    return list_files(spark, root).selectExpr(
        "xxhash64(top, folder, file_name, size_bytes, modified_at) AS file_id",
        "IF(top RLIKE '^(0|[1-9][0-9]{0,17})$', bigint(top), xxhash64(top)) AS drop_id",
        "folder",
        "file_name",
        "modified_at",
        "binary(NULL) AS file_bytes",
        "size_bytes",
        "file_uri",
    )


def read_drop_folders(spark: SparkSession, root: str) -> DataFrame:
    """Materialize a snapshot of `list_drop_folders` so that all steps of a run see the same files."""
    return materialize(list_drop_folders(spark, root), "listing")


def with_file_overrides(
    files: DataFrame, paths: Mapping[tuple[int, str], str]
) -> DataFrame:
    """Replace all files in each ``(drop_id, folder)`` with the file at the given path, regardless of its name."""
    for (drop_id, folder), path in paths.items():
        location = Location(files.sparkSession, path)
        if not location.exists():
            raise InputError(f"There is no file {path}")
        override_df = files.sparkSession.range(1, numPartitions=1).selectExpr(
            f"{drop_id:d}L AS drop_id",
            f"{literal(folder)} AS folder",
            f"{literal(path.rpartition('/')[2])} AS file_name",
            f"{literal(location.uri())} AS file_uri",
        )
        candidate_df = with_columns(
            override_df,
            file_id="xxhash64(file_uri, drop_id, folder)",
            file_name=f"IF({IS_CANDIDATE}, file_name, {literal(DROP_FOLDERS[folder].file_name or 'given.xlsx')})",
        )
        files = union_all(
            files.filter(
                f"NOT (drop_id = {drop_id:d}L AND folder = {literal(folder)})"
            ),
            candidate_df,
        )
    return files


def _choose_file_per_folder(files: DataFrame) -> DataFrame:
    take_first_folders = literals(
        name for name, spec in DROP_FOLDERS.items() if spec.takes_first
    )
    return aggregate_by(
        files.filter(IS_CANDIDATE),
        ["drop_id", "folder"],
        candidates_in_folder="count(*)",
        chosen_id=f"IF(count(*) = 1 OR folder IN ({take_first_folders}), min(struct(file_name, file_id)).file_id, NULL)",
    )


def build_file_manifest(files: DataFrame) -> DataFrame:
    """Return every file with its size and its ``candidate`` and ``chosen`` flags.

    If there are multiple rosters, the first by name is chosen. Other folders require exactly one candidate, because
    guessing between two exports could report stale client data.
    """
    size_expr = (
        "size_bytes"
        if "size_bytes" in files.columns
        else "bigint(length(file_bytes)) AS size_bytes"
    )
    metadata_df = files.selectExpr(
        "file_id", "drop_id", "folder", "file_name", size_expr
    )
    return lookup_join(
        metadata_df, _choose_file_per_folder(files), ["drop_id", "folder"], ["file_id"]
    ).selectExpr(
        *metadata_df.columns,
        f"{IS_CANDIDATE} AS candidate",
        "coalesce(candidates_in_folder, 0) AS candidates_in_folder",
        "file_id <=> chosen_id AS chosen",
    )


def get_candidate_workbooks(files: DataFrame) -> DataFrame:
    """Return all candidate workbooks, chosen or not, repartitioned for decoding."""
    return _repartition_for_decoding(files.filter(f"{IS_CANDIDATE} AND {IS_WORKBOOK}"))


def get_chosen_files(files: DataFrame) -> DataFrame:
    """Return the chosen files with their ``candidates_in_folder`` count, repartitioned for decoding.

    A broadcast or co-partitioned shuffle hash join ensures that file contents are shuffled only once and never sorted.
    """
    chosen_df = (
        _choose_file_per_folder(files)
        .selectExpr("chosen_id AS file_id", "candidates_in_folder")
        .filter("file_id IS NOT NULL")
    )
    hinted_df = (
        chosen_df.hint("broadcast")
        if fits_broadcast(chosen_df)
        else _repartition_for_decoding(chosen_df).hint("shuffle_hash")
    )
    return _repartition_for_decoding(files.filter(IS_CANDIDATE)).join(
        hinted_df, "file_id"
    )


def _repartition_for_decoding(files: DataFrame) -> DataFrame:
    """Repartition files across all cores, since decoding costs far more than shuffling the compressed bytes."""
    return files.repartition(task_count(files.sparkSession), "file_id")
