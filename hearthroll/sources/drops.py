"""Bulk load all agencies' raw files into the report's input tables, each with a ``drop_id`` column."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame

from hearthroll.functions.cells import parse_cell
from hearthroll.functions.numbers import parse_id
from hearthroll.functions.sql import labels_where, literal, literals, aggregate_by
from hearthroll.functions.text import or_empty
from hearthroll.scale.scratch import materialize
from hearthroll.schema import ENROLLMENT_FIELDS, ROUTE_FIELDS
from hearthroll.sources.decoding import HEADER_ROW
from hearthroll.sources.files import DROP_FOLDERS, case_by_folder, get_chosen_files
from hearthroll.sources.sheets import IS_FILE_ROW, decode_records
from hearthroll.sources.tables import get_missing_column_default


def _expected_headers(folder: str, required: bool) -> list[str]:
    return [
        field.header
        for field in DROP_FOLDERS[folder].fields
        if field.required == required
    ]


def _decode_to_columns(files_df: DataFrame) -> DataFrame:
    """Decode each expected field into its own column, so reads of the materialized table can use column pruning."""
    sheets_df = decode_records(
        files_df,
        {
            name: {
                field.header: get_missing_column_default(field)
                for field in folder.fields
            }
            for name, folder in DROP_FOLDERS.items()
        },
        {name: set(_expected_headers(name, required=True)) for name in DROP_FOLDERS},
    )
    required = case_by_folder(
        {
            folder: literal(_expected_headers(folder, required=True))
            for folder in DROP_FOLDERS
        }
    )
    optional = case_by_folder(
        {
            folder: literal(_expected_headers(folder, required=False))
            for folder in DROP_FOLDERS
        }
    )
    metadata_expr = f"""struct(
        headers, error, data_rows, candidates_in_folder,
        array_except({required}, headers) AS missing_required, array_except({optional}, headers) AS missing_optional
    )"""
    return sheets_df.selectExpr(
        "drop_id",
        "folder",
        "file_name",
        "sheet_row",
        f"IF({IS_FILE_ROW}, {metadata_expr}, NULL) AS file",
        *(f"cell_{position}" for position in range(len(ENROLLMENT_FIELDS))),
        f"IF({IS_FILE_ROW}, 'files', folder) AS part",
    )


class Drops:
    """Decodes the selected files of all drops once into a materialized table and exposes them as typed DataFrames.

    A file that is unreadable or lacks a required header yields no data rows and does not affect other files.

    Attributes:
        files: The input file table, filtered to the requested folders.
    """

    def __init__(self, files_df: DataFrame, folders: Iterable[str] | None = None):
        self.files = (
            files_df
            if folders is None
            else files_df.filter(f"folder IN ({literals(folders)})")
        )
        self._sheets = materialize(
            _decode_to_columns(get_chosen_files(self.files)),
            "sheets",
            partition_by=["part"],
        )

    def texts(self, folder: str) -> DataFrame:
        """Return the data rows of one folder's files, with one string column per expected header."""
        cell_exprs = (
            f"cell_{position} AS {field.name}"
            for position, field in enumerate(DROP_FOLDERS[folder].fields)
        )
        return self._sheets.filter(f"part = {literal(folder)}").selectExpr(
            "drop_id", "file_name", "sheet_row", *cell_exprs
        )

    @cached_property
    def opened(self) -> DataFrame:
        """One metadata row per selected file, with its ``headers``, any ``error`` and its missing headers."""
        return self._sheets.filter("part = 'files'").selectExpr(
            "drop_id", "folder", "file_name", "file.*"
        )

    @cached_property
    def bad_client_ids(self) -> DataFrame:
        """Enrollment workbooks with non-integer client ids, with the invalid row count and first invalid row number."""
        invalid_df = self.texts("enrollments").filter(
            f"client_id IS NOT NULL AND {parse_id('client_id')} IS NULL"
        )
        return aggregate_by(
            invalid_df,
            ["drop_id", "file_name"],
            bad_rows="count(*)",
            first_bad_row="min(sheet_row)",
        )

    @cached_property
    def unchecked_enrollments(self) -> DataFrame:
        """Typed enrollment rows before validation, including rows from workbooks in `bad_client_ids`."""
        return self.texts("enrollments").selectExpr(
            "drop_id",
            "sheet_row AS src_row",
            *(f"{parse_cell(field)} AS {field.name}" for field in ENROLLMENT_FIELDS),
            "move_in_date IS NOT NULL AS has_move_in",
        )

    @cached_property
    def enrollments(self) -> DataFrame:
        """Typed enrollment rows. An invalid client id rejects the entire workbook, since nulling it would merge clients."""
        return self.unchecked_enrollments.join(
            self.bad_client_ids, "drop_id", "left_anti"
        )

    @cached_property
    def export_shapes(self) -> DataFrame:
        """Each drop's enrollment column count (``enrollment_columns``) and missing optional columns (``absent``)."""
        absent_conditions = {
            field.name: f"NOT array_contains(headers, {literal(field.header)})"
            for field in ENROLLMENT_FIELDS
            if not field.required
        }
        return self.opened.filter("folder = 'enrollments'").selectExpr(
            "drop_id",
            "size(headers) AS enrollment_columns",
            f"{labels_where(absent_conditions)} AS absent",
        )

    @cached_property
    def referrals(self) -> DataFrame:
        """Raw referral rows."""
        return self.texts("referrals").withColumnRenamed("sheet_row", "src_row")

    @cached_property
    def roster(self) -> DataFrame:
        """Raw roster rows."""
        return self.texts("roster").withColumnRenamed("sheet_row", "src_row")

    @cached_property
    def mask_rules(self) -> DataFrame:
        """Raw mask rules, numbered by sheet row."""
        return self.texts("masks").withColumnRenamed("sheet_row", "rule_no")

    @cached_property
    def routing_rules(self) -> DataFrame:
        """Raw routing rules, numbered from 1. Missing fields default to ''."""
        field_exprs = (
            f"{or_empty(field.name)} AS {field.name}" for field in ROUTE_FIELDS
        )
        return self.texts("routes").selectExpr(
            "drop_id", f"bigint(sheet_row - {HEADER_ROW}) AS rule_no", *field_exprs
        )
