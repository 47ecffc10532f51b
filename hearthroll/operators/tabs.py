"""Build report tab metadata: the catalog, visible columns, row counts and column widths."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from hearthroll.errors import InputError
from hearthroll.functions.cells import display_length
from hearthroll.functions.sql import (
    all_of,
    with_columns,
    labels_where,
    literal,
    literals,
    aggregate_by,
)
from hearthroll.functions.text import is_blank
from hearthroll.operators.rules import RuleSet
from hearthroll.schema import (
    ALL_TAB,
    LOCATION_FIELD,
    LOCATION_INDEX,
    REDUCED_LAYOUT_EXCLUDED_COLUMNS,
    REPORT_FIELDS,
    TAB_FIELDS,
    names,
    get_scope_columns,
)

MAX_STANDARD_TABS = 1000

# Row order within a tab. Client and program are a unique key after deduplication, so there are no ties.
TAB_SORT_COLUMNS = ("program_name", "event_key", "client_id")

# Column widths, in characters.
WIDTH_PADDING = 2
MIN_WIDTH = 8
MIN_PROGRAM_WIDTH = 40
MAX_WIDTH = 50

_HEADERS = f"map({literals(part for field in TAB_FIELDS for part in (field.name, field.header))})"


def tab_catalog(
    report_tabs: DataFrame,
    routes: RuleSet,
    missing_columns: Collection[str] = (),
    drops: DataFrame | None = None,
) -> DataFrame:
    """List the standard tabs, followed by any tabs referenced only in routing rules so that no routed row is lost.

    Returns one row per tab, with ``tab_name``, ``tab_order``, ``layout``, a consecutive ``sheet_no``, and the
    optional columns that are ``absent`` from the export. For per-drop rules, ``drops`` provides each ``drop_id``
    with its ``absent`` list, and each drop gets its own catalog.
    """
    standard_tabs = sorted(
        report_tabs.take(MAX_STANDARD_TABS + 1),
        key=lambda tab: (tab.tab_order, tab.tab_name),
    )
    if len(standard_tabs) > MAX_STANDARD_TABS:
        raise InputError(f"A report can have at most {MAX_STANDARD_TABS} standard tabs")
    if ALL_TAB not in (tab.tab_name for tab in standard_tabs):
        raise InputError(f"The standard tabs must include {ALL_TAB}")

    single_report_query = (
        f"SELECT CAST({literal(missing_columns)} AS array<string>) AS absent"
    )
    reports = (
        report_tabs.sparkSession.sql(single_report_query) if drops is None else drops
    )
    max_order = max((tab.tab_order for tab in standard_tabs), default=0)
    rule_tab_names = f"filter(rules.tab_name, name -> NOT {is_blank('name')})"
    extra_names = f"sort_array(array_except({rule_tab_names}, {literal(tab.tab_name for tab in standard_tabs)}))"
    extra_tab = (
        f"struct(name AS tab_name, {max_order} + i + 1 AS tab_order, 'full' AS layout)"
    )
    tabs = f"concat({literal(tab.asDict() for tab in standard_tabs)}, transform({extra_names}, (name, i) -> {extra_tab}))"
    exploded = routes.attach(reports).selectExpr(
        *get_scope_columns(reports), "absent", f"posexplode({tabs}) AS (position, tab)"
    )
    return exploded.selectExpr(
        *get_scope_columns(reports), "tab.*", "position + 1 AS sheet_no", "absent"
    )


def is_shown(column: str) -> str:
    """Return a SQL predicate for whether a tab shows the column. Requires the ``layout`` and ``absent`` columns."""
    if column == LOCATION_FIELD.name:
        return "(layout = 'location')"
    layout_conditions = (
        ["layout != 'reduced'"] if column in REDUCED_LAYOUT_EXCLUDED_COLUMNS else []
    )
    return all_of(
        [*layout_conditions, f"NOT array_contains(absent, {literal(column)})"]
    )


def with_shown_columns(catalog: DataFrame) -> DataFrame:
    """Add each tab's visible ``columns`` and their ``headers`` to the catalog, in display order."""
    visible_columns = labels_where(
        {column: is_shown(column) for column in names(REPORT_FIELDS)}
    )
    with_location = (
        f"array_insert(columns, {LOCATION_INDEX + 1}, {literal(LOCATION_FIELD.name)})"
    )
    columns = f"IF({is_shown(LOCATION_FIELD.name)}, {with_location}, columns)"
    tab_layouts = with_columns(
        with_columns(catalog, columns=visible_columns), columns=columns
    )
    return with_columns(
        tab_layouts, headers=f"transform(columns, name -> {_HEADERS}[name])"
    ).drop("absent")


def build_tab_manifest(
    catalog: DataFrame, tab_rows: DataFrame, weight: str = "1L"
) -> DataFrame:
    """Return the catalog with each tab's columns, ``row_count`` and ``column_count``, including empty tabs.

    Each row of ``tab_rows`` represents ``weight`` report rows.
    """
    join_keys = [*get_scope_columns(catalog), "tab_name"]
    tab_counts = catalog.join(
        aggregate_by(tab_rows, join_keys, row_count=f"sum({weight})"), join_keys, "left"
    )
    return with_columns(
        with_shown_columns(tab_counts),
        row_count="coalesce(row_count, 0)",
        column_count="size(columns)",
    )


def with_column_widths(catalog: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """Add ``widths`` to the catalog: each visible column's ``header``, ``longest`` length and auto-fit ``width``."""
    join_keys = [*get_scope_columns(catalog), "tab_name"]
    lengths = ", ".join(
        f"'{field.name}', max({display_length(field)})" for field in TAB_FIELDS
    )
    max_length = "greatest(length(header), lengths[name])"
    min_width = f"IF(name = 'program_name', {MIN_PROGRAM_WIDTH}, {MIN_WIDTH})"
    width = f"least(greatest({max_length}, {min_width}) + {WIDTH_PADDING}, {MAX_WIDTH})"
    tab_stats = catalog.join(
        aggregate_by(
            tab_rows, join_keys, lengths=f"map({lengths})", row_count="count(*)"
        ),
        join_keys,
        "left",
    )
    width_struct = (
        f"named_struct('header', header, 'longest', {max_length}, 'width', {width})"
    )
    widths = f"zip_with(columns, headers, (name, header) -> {width_struct})"
    return with_columns(with_shown_columns(tab_stats), widths=widths).drop("lengths")
