"""Write report tabs as Parquet: one dataset per layout, partitioned so that each tab can be read independently."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from hearthroll.functions.sql import union_all
from hearthroll.scale.joins import lookup_join
from hearthroll.schema import (
    LAYOUTS,
    TAB_FIELDS,
    layout_fields,
    names,
    get_scope_columns,
    select_exprs_with_nulls,
)
from hearthroll.sinks.publication import Dataset

# A tab's partition folder name: the sheet number for uniqueness, plus a filesystem-safe tab name for readability.
TAB_FOLDER = "format_string('%02d-%s', sheet_no, left(regexp_replace(tab_name, '[^A-Za-z0-9]+', '_'), 40))"


def build_tab_dataset(
    numbered_df: DataFrame, layout: str, absent_columns: Collection[str] = ()
) -> Dataset:
    """Build one layout's dataset with ``row_no`` and the layout's columns, preserving the row order from numbering."""
    output_df = numbered_df.selectExpr(
        *get_scope_columns(numbered_df),
        "tab",
        "row_no",
        *names(layout_fields(layout, absent_columns)),
    )
    return Dataset(output_df, partition_by=["tab"])


def read_tabs(read_dataset: Callable[[str], DataFrame]) -> DataFrame:
    """Read all published tabs into one DataFrame. Columns outside a tab's layout are null.

    ``read_dataset`` loads a dataset by name.
    """
    lines_df = union_all(*(read_dataset(f"{layout}_tabs") for layout in LAYOUTS))
    join_keys = [*get_scope_columns(lines_df), "tab"]
    joined_df = lookup_join(
        lines_df,
        read_dataset("manifest").select(*join_keys, "tab_name", "tab_order"),
        join_keys,
        ["row_no"],
    )
    cell_exprs = select_exprs_with_nulls(
        TAB_FIELDS, set(names(TAB_FIELDS)) - set(lines_df.columns)
    )
    return joined_df.selectExpr(
        *get_scope_columns(lines_df), "tab_name", "tab_order", "row_no", *cell_exprs
    )
