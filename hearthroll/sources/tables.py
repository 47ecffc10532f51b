"""Load the typed Parquet inputs and validate them against their declared schemas."""

import logging
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthroll import schema
from hearthroll.config import DEFAULT_ROUTES, STANDARD_TABS, TAB_LAYOUTS
from hearthroll.errors import InputError, MissingColumnsError
from hearthroll.functions.cells import parse_cell
from hearthroll.functions.numbers import parse_id
from hearthroll.functions.sql import with_columns, literal, literals
from hearthroll.functions.text import WHITE_SPACE
from hearthroll.schema import RULE_NO, SOURCE_ROW, Field
from hearthroll.sources.decoding import NULL_TOKENS
from hearthroll.storage import Location

log = logging.getLogger(__name__)

TABLE_FIELDS = {
    "enrollments": (SOURCE_ROW, *schema.ENROLLMENT_FIELDS),
    "enrollment_archive": (
        SOURCE_ROW,
        Field("export_date", "date", required=True),
        Field("export_no", "int", required=True),
        Field("received_at", "timestamp_ntz", required=True),
        *schema.ENROLLMENT_FIELDS,
    ),
    "legal_referrals": (
        SOURCE_ROW,
        *schema.REFERRAL_FIELDS,
        Field("referral_date", "date"),
        Field("matter", "string"),
    ),
    "staff_roster": (SOURCE_ROW, *schema.ROSTER_FIELDS),
    "mask_rules": (RULE_NO, *schema.MASK_FIELDS),
    "routing_rules": (RULE_NO, *schema.ROUTE_FIELDS),
    "default_routes": (
        RULE_NO,
        *schema.ROUTE_FIELDS,
        Field("case_sensitive", "boolean", required=True),
    ),
    "report_tabs": (
        Field("tab_name", "string", required=True),
        Field("tab_order", "int", required=True),
        Field("layout", "string", required=True),
    ),
    "export_files": (
        Field("file_id", "bigint", required=True),
        Field("drop_id", "bigint", required=True),
        Field("folder", "string", required=True),
        Field("file_name", "string", required=True),
        Field("modified_at", "timestamp_ntz"),
        Field("file_bytes", "binary", required=True),
    ),
}

# Extra columns that loaders add to the declared schema: a flag for any Move-In Date entry, and file listing metadata.
PASSTHROUGH_COLUMNS = ("has_move_in", "size_bytes", "file_uri")


def conform_to_schema(
    df: DataFrame, fields: Sequence[Field], table: str
) -> tuple[DataFrame, list[str]]:
    """Conform a DataFrame to the declared schema and return it with the names of any missing optional columns.

    Columns are matched by name or spreadsheet header, ignoring surrounding whitespace. Missing optional columns are
    filled with a default and logged; missing required columns raise `MissingColumnsError`.

    A column with a mismatched type is parsed from its string form, and invalid values become null. A non-integer id
    raises `InputError` instead, since nulling it would merge distinct clients.
    """
    columns_by_name = {
        column.strip(WHITE_SPACE): column for column in reversed(df.columns)
    }
    source_columns = {
        field: columns_by_name.get(field.name)
        or columns_by_name.get(field.header or field.name)
        for field in fields
    }
    missing_required = [
        field.name
        for field, source in source_columns.items()
        if field.required and not source
    ]
    if missing_required:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing_required)}"
        )
    missing_optional = [
        field.name for field, source in source_columns.items() if not source
    ]
    if missing_optional:
        log.warning("%s lacks optional columns: %s", table, ", ".join(missing_optional))

    def build_column_expr(field: Field) -> str:
        default = f"CAST({literal(get_missing_column_default(field))} AS {field.type})"
        return (
            f"`{source_columns[field].replace('`', '``')}`"
            if source_columns[field]
            else default
        )

    passthrough_columns = [
        column for column in PASSTHROUGH_COLUMNS if column in df.columns
    ]
    renamed_df = df.selectExpr(
        *(f"{build_column_expr(field)} AS {field.name}" for field in fields),
        *passthrough_columns,
    )
    actual_types = dict(renamed_df.dtypes)
    mismatched_fields = [
        field for field in fields if actual_types[field.name] != field.type
    ]
    return (
        _parse_columns(renamed_df, mismatched_fields, table)
        if mismatched_fields
        else renamed_df
    ), missing_optional


def _parse_columns(df: DataFrame, fields: Sequence[Field], table: str) -> DataFrame:
    """Parse columns like workbook cells. A cast would round ids, or fail and expose the invalid value in its error."""
    string_df = with_columns(
        df, **{field.name: f"CAST({field.name} AS STRING)" for field in fields}
    )
    null_literals = literals(["", *sorted(NULL_TOKENS)])
    non_string_fields = [field for field in fields if field.type != "string"]
    string_df = with_columns(
        string_df,
        **{
            field.name: f"IF({field.name} IN ({null_literals}), NULL, {field.name})"
            for field in non_string_fields
        },
    )
    for field in (field for field in non_string_fields if field.type == "bigint"):
        invalid_df = string_df.filter(
            f"{field.name} IS NOT NULL AND {parse_cell(field)} IS NULL"
        )
        count, first_row = invalid_df.selectExpr(
            "count(*)", f"min({parse_id(f'string({df.columns[0]})')})"
        ).first()
        if count:
            raise InputError(
                f"{table}: {field.name} is not a whole number in {count} rows, first in row {first_row}"
            )
    parse_exprs = {
        field.name: f"try_cast({parse_cell(field)} AS {field.type})"
        for field in non_string_fields
    }
    if "move_in_date" in parse_exprs:
        parse_exprs["has_move_in"] = "move_in_date IS NOT NULL"
    return with_columns(string_df, **parse_exprs)


def get_missing_column_default(field: Field) -> str | None:
    """Return the default for a missing optional column: '' for ``office_location``, otherwise null."""
    return "" if field.name == "office_location" else None


def empty_table(spark: SparkSession, fields: Sequence[Field]) -> DataFrame:
    """Create an empty DataFrame with the given fields."""
    return (
        spark.range(1)
        .filter("false")
        .selectExpr(*schema.select_exprs_with_nulls(fields, schema.names(fields)))
    )


class _LoadedTable(NamedTuple):
    stored: DataFrame
    rows: DataFrame
    absent: list[str]


class Tables:
    """The input tables of a run, loaded lazily.

    Each table is read from ``<folder>/<table>.parquet``, either a file or a directory. A keyword argument named after
    the table overrides that with another path, a DataFrame, or None for "not supplied". The roster and the two rule
    tables are optional: missing or unusable ones are read as empty, which triggers the built-in fallback.
    The standard tabs and default routes are also built in.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        **overrides: str | DataFrame | None,
    ):
        unknown_tables = overrides.keys() - TABLE_FIELDS.keys()
        if unknown_tables:
            raise TypeError(f"Unknown tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self._sources = {
            table: folder and f"{folder}/{table}.parquet" for table in TABLE_FIELDS
        } | overrides
        self._opened: dict[str, _LoadedTable] = {}

    @property
    def enrollments(self) -> DataFrame:
        """The current export, with roughly one row per client, program and event."""
        return self.read("enrollments")

    @property
    def archive(self) -> DataFrame:
        """Historical exports, including every version for each export date."""
        return self.read("enrollment_archive")

    @property
    def referrals(self) -> DataFrame:
        """Legal aid referrals, with raw client ids as entered."""
        return self.read("legal_referrals")

    @cached_property
    def roster(self) -> DataFrame:
        """The raw staff roster."""
        return self._open_if_usable("staff_roster")

    @cached_property
    def mask_rules(self) -> DataFrame:
        """The raw masking rules that control which fields each program shows."""
        return self._open_if_usable("mask_rules")

    @cached_property
    def routing_rules(self) -> DataFrame:
        """The raw routing rules that assign rows to tabs."""
        return self.read_if_present("routing_rules")

    @property
    def default_routes(self) -> DataFrame:
        """The fallback routes used when no routing rules are supplied."""
        default_rows = [
            (rule_no, *route) for rule_no, route in enumerate(DEFAULT_ROUTES, 1)
        ]
        return self.read_if_present("default_routes", default_rows)

    @property
    def report_tabs(self) -> DataFrame:
        """The standard tabs, with their order and layout."""
        default_rows = [
            (tab, order, TAB_LAYOUTS.get(tab, "full"))
            for order, tab in enumerate(STANDARD_TABS, 1)
        ]
        return self.read_if_present("report_tabs", default_rows)

    @property
    def export_files(self) -> DataFrame:
        """The raw files from other agencies, one row per file."""
        return self.read("export_files")

    def read(self, table: str) -> DataFrame:
        """Read an input table by name, conformed to its declared schema."""
        return self._open(table).rows

    def read_if_present(
        self, table: str, default_rows: Sequence[tuple] = ()
    ) -> DataFrame:
        """Read an input table, falling back to ``default_rows`` if it was not supplied."""
        source = self._sources[table]
        fields = TABLE_FIELDS[table]
        if isinstance(source, DataFrame) or (
            source and Location(self.spark, source).exists()
        ):
            return self.read(table)
        if not default_rows:
            return empty_table(self.spark, fields)
        columns = ", ".join(
            f"CAST(col{n} AS {field.type}) AS {field.name}"
            for n, field in enumerate(fields, 1)
        )
        return self.spark.sql(
            f"SELECT {columns} FROM VALUES {', '.join(f'({literals(row)})' for row in default_rows)}"
        )

    def as_stored(self, table: str) -> DataFrame:
        """Return the raw input table, including any undeclared columns."""
        return self._open(table).stored

    def absent_columns(self, table: str = "enrollments") -> list[str]:
        """Return the optional columns missing from the table. Report tabs omit these columns."""
        return self._open(table).absent

    def exact_location(self, table: str) -> str | None:
        """Return the table's path if its files contain every declared column name and type, otherwise None."""
        source = self._sources[table]
        declared_dtypes = {(field.name, field.type) for field in TABLE_FIELDS[table]}
        return (
            source
            if isinstance(source, str)
            and declared_dtypes <= set(self._open(table).stored.dtypes)
            else None
        )

    def _open(self, table: str) -> _LoadedTable:
        if table not in self._opened:
            source = self._sources[table]
            if source is None:
                raise InputError(f"No location was given for {table}")
            raw_df = (
                source
                if isinstance(source, DataFrame)
                else self.spark.read.parquet(source)
            )
            self._opened[table] = _LoadedTable(
                raw_df, *conform_to_schema(raw_df, TABLE_FIELDS[table], table)
            )
        return self._opened[table]

    def _open_if_usable(self, table: str) -> DataFrame:
        try:
            return self.read_if_present(table)
        except MissingColumnsError as error:
            log.warning("%s; it is ignored", error)
            return empty_table(self.spark, TABLE_FIELDS[table])
