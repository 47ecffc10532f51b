"""Read individual workbooks and manually edited files as input tables for the jobs that run on typed exports."""

from pyspark.sql import DataFrame, SparkSession

from hearthroll.errors import InputError
from hearthroll.sources.drops import Drops
from hearthroll.sources.files import DROP_FOLDERS, with_file_overrides
from hearthroll.sources.tables import TABLE_FIELDS, empty_table

# Maps each table that can be supplied as a workbook or CSV file to the drop folder with the same file schema.
EDITED_TABLES = {
    "enrollments": "enrollments",
    "legal_referrals": "referrals",
    "staff_roster": "roster",
    "mask_rules": "masks",
    "routing_rules": "routes",
}


def read_edited_file(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read an export, roster or mask workbook, or a routing CSV, as a table override for `Tables`.

    Values remain strings and columns with missing headers are dropped, so `Tables` handles casting and missing
    columns as it does for any other source.
    """
    folder = EDITED_TABLES[table]
    drops = Drops(
        with_file_overrides(
            empty_table(spark, TABLE_FIELDS["export_files"]), {(0, folder): path}
        )
    )
    metadata = drops.opened.first()
    if metadata.data_rows == 0:
        return empty_table(spark, TABLE_FIELDS[table])
    if metadata.error:
        raise InputError(f"{path} cannot be decoded: {metadata.error}")
    row_no_column = TABLE_FIELDS[table][0].name
    df = (
        drops.routing_rules
        if folder == "routes"
        else drops.texts(folder).withColumnRenamed("sheet_row", row_no_column)
    )
    absent_columns = [
        field.name
        for field in DROP_FOLDERS[folder].fields
        if field.header not in metadata.headers
    ]
    return df.drop("drop_id", "file_name", *absent_columns)
