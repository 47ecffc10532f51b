"""Validate drops before a run. Findings refer to files, headers and row numbers, and never contain client data."""

from pyspark.sql import DataFrame

from hearthroll.functions.cells import parse_cell
from hearthroll.functions.sql import (
    with_columns,
    labels_where,
    literal,
    literals,
    aggregate_by,
    union_all,
)
from hearthroll.functions.text import is_blank
from hearthroll.operators.masking import build_mask_rule_set
from hearthroll.operators.routing import build_routing_rule_set
from hearthroll.operators.rules import HAS_BAD_PATTERN
from hearthroll.schema import ENROLLMENT_FIELDS
from hearthroll.sources.drops import Drops
from hearthroll.sources.files import (
    REQUIRED_FOLDERS,
    DROP_FOLDERS,
    IS_CANDIDATE,
    case_by_folder,
)
from hearthroll.sources.sheets import IS_FILE_ROW, get_unreadable_files

# Findings that block a drop from running, most fundamental first. All others are warnings.
PROBLEMS = (
    "file_count",
    "unreadable",
    "missing_columns",
    "bad_client_id",
    "bad_pattern",
)

_IS_ESSENTIAL = f"folder IN ({literals(REQUIRED_FOLDERS)})"
_DECODE_ERROR_DETAIL = "concat('cannot be decoded: ', error)"


def check_headers(sheets: DataFrame) -> DataFrame:
    """Return one row per readable decoded workbook and expected header, with its position and the action if missing."""

    def build_expected_headers_expr(folder: str) -> str:
        missing_required_action = (
            "fail" if DROP_FOLDERS[folder].essential else "ignore_source"
        )
        fields = DROP_FOLDERS[folder].fields
        return literal(
            {
                "header": f.header,
                "if_absent": missing_required_action if f.required else "continue",
            }
            for f in fields
        )

    readable_files = sheets.filter(f"{IS_FILE_ROW} AND error IS NULL")
    return readable_files.selectExpr(
        "*",
        f"inline({case_by_folder({folder: build_expected_headers_expr(folder) for folder in DROP_FOLDERS})})",
    ).selectExpr(
        "drop_id",
        "folder",
        "header",
        "file_id",
        "array_contains(headers, header) AS present",
        "get(header_columns, int(array_position(headers, header)) - 1) AS column_no",
        "if_absent",
    )


def _to_findings(
    df: DataFrame,
    finding: str,
    detail: str,
    folder: str = "folder",
    file_name: str = "file_name",
) -> DataFrame:
    return df.selectExpr(
        "drop_id",
        f"{folder} AS folder",
        f"{file_name} AS file_name",
        f"{finding} AS finding",
        f"{detail} AS detail",
    )


def unreadable_findings(sheets: DataFrame) -> DataFrame:
    """Return a finding for each file that could not be decoded."""
    return _to_findings(
        get_unreadable_files(sheets), "'unreadable'", _DECODE_ERROR_DETAIL
    )


def file_findings(drops: Drops) -> DataFrame:
    """Return file-level findings for each selected file: the ``finding`` type and a human-readable ``detail``."""

    def build_finding_expr(finding: str, detail: str) -> str:
        return f"named_struct('finding', '{finding}', 'detail', {detail})"

    missing_required_detail = (
        "concat('lacks the required headers ', array_join(missing_required, ', '))"
    )
    missing_optional_detail = (
        "concat('lacks the optional headers ', array_join(missing_optional, ', '))"
    )
    content_finding = f"""CASE
        WHEN error IS NOT NULL THEN {build_finding_expr("unreadable", _DECODE_ERROR_DETAIL)}
        WHEN folder = 'routes' THEN IF(data_rows > 0 AND size(missing_required) > 0, {build_finding_expr("unreadable", missing_required_detail)}, NULL)
        WHEN size(missing_required) > 0 AND {_IS_ESSENTIAL} THEN {build_finding_expr("missing_columns", missing_required_detail)}
        WHEN size(missing_required) > 0 THEN {build_finding_expr("ignored_source", missing_required_detail)}
        WHEN size(missing_optional) > 0 THEN {build_finding_expr("absent_optional", missing_optional_detail)}
    END"""
    multiple_files_finding = build_finding_expr(
        "several_files",
        "concat('is the first by name of ', candidates_in_folder, ' files')",
    )
    findings = with_columns(
        drops.opened,
        found=f"explode(array({content_finding}, IF(candidates_in_folder > 1, {multiple_files_finding}, NULL)))",
    )
    return _to_findings(
        findings.filter("found IS NOT NULL"), "found.finding", "found.detail"
    )


def client_id_findings(drops: Drops) -> DataFrame:
    """Return a finding for each enrollment workbook rejected because of an invalid client id."""
    detail = "format_string('Client ID is not a whole number in %d rows, first in row %d', bad_rows, first_bad_row)"
    return _to_findings(
        drops.bad_client_ids, "'bad_client_id'", detail, folder="'enrollments'"
    )


def stale_findings(workbooks: DataFrame, status: DataFrame) -> DataFrame:
    """Return a finding for each listed report workbook left from an earlier run because its drop is not runnable."""
    workbooks_with_drop_id = with_columns(
        workbooks, drop_id="try_cast(regexp_extract(top, '^drop_id=(.+)') AS BIGINT)"
    )
    stale_workbooks = workbooks_with_drop_id.filter(
        "drop_id IS NOT NULL AND folder = ''"
    ).join(status.filter("runnable"), "drop_id", "left_anti")
    return _to_findings(
        stale_workbooks,
        "'stale_workbook'",
        "'is left from an earlier run; this run could not replace it'",
        "top",
    )


def unparsed_cells(drops: Drops) -> DataFrame:
    """Count the non-null ``cells`` that fail to parse as a number or date, per drop and typed export column.

    Also returns the first affected row. Workbooks with an invalid client id are excluded, as none of their cells load.
    """
    loaded_rows = drops.texts("enrollments").join(
        drops.bad_client_ids, "drop_id", "left_anti"
    )
    typed_fields = [field for field in ENROLLMENT_FIELDS if field.type != "string"]
    parse_failure_conditions = {
        field.header: f"{field.name} IS NOT NULL AND {parse_cell(field)} IS NULL"
        for field in typed_fields
    }
    unparsed_cells = with_columns(
        loaded_rows, header=f"explode({labels_where(parse_failure_conditions)})"
    )
    return aggregate_by(
        unparsed_cells,
        ["drop_id", "header"],
        cells="count(*)",
        first_row="min(sheet_row)",
    )


def _file_count_findings(files: DataFrame) -> DataFrame:
    count_exprs = {
        folder: f"count_if(folder = '{folder}' AND {IS_CANDIDATE})"
        for folder in REQUIRED_FOLDERS
    }
    folder_counts = aggregate_by(files, ["drop_id"], **count_exprs).unpivot(
        "drop_id", list(count_exprs), "folder", "found"
    )
    invalid_folders = folder_counts.filter("found != 1")
    return _to_findings(
        invalid_folders,
        "'file_count'",
        "concat('needs one workbook but has ', found)",
        file_name="string(NULL)",
    )


def _bad_pattern_findings(rules: DataFrame, folder: str, rule_label: str) -> DataFrame:
    detail = f"concat('{rule_label} ', rule_no, ' holds an invalid regular expression')"
    file_name = literal(DROP_FOLDERS[folder].file_name)
    return _to_findings(
        rules.filter(HAS_BAD_PATTERN),
        "'bad_pattern'",
        detail,
        literal(folder),
        file_name,
    )


def get_drop_status(drops: Drops) -> DataFrame:
    """Return one row per drop: whether it is ``runnable``, its top-priority ``problem``, and the optional inputs used.

    ``findings`` lists all of the drop's problems and warnings: at most a few per file and one per rule.
    """
    optional_inputs = {
        "uses_roster": drops.roster.filter(f"NOT {is_blank('login_name')}"),
        "uses_masks": drops.mask_rules.filter(f"NOT {is_blank('program_pattern')}"),
        "uses_routes": drops.routing_rules,
    }
    findings = [
        _file_count_findings(drops.files),
        file_findings(drops),
        client_id_findings(drops),
        _bad_pattern_findings(
            build_mask_rule_set(drops.mask_rules).frame, "masks", "row"
        ),
        _bad_pattern_findings(
            build_routing_rule_set(drops.routing_rules).frame, "routes", "rule"
        ),
    ]
    status_inputs = union_all(
        drops.files.select("drop_id"),
        union_all(*findings).selectExpr(
            "drop_id", "struct(folder, file_name, finding, detail) AS found"
        ),
        *(
            df.selectExpr("drop_id", f"true AS {name}")
            for name, df in optional_inputs.items()
        ),
    )
    usage_exprs = {name: f"count({name}) > 0" for name in optional_inputs}
    problem_expr = f"get(array_intersect({literal(PROBLEMS)}, findings.finding), 0)"
    return with_columns(
        aggregate_by(
            status_inputs, ["drop_id"], findings="collect_list(found)", **usage_exprs
        ),
        problem=problem_expr,
    ).selectExpr(
        "drop_id",
        "problem IS NULL AS runnable",
        "problem",
        *(f"IF(problem IS NULL, {name}, NULL) AS {name}" for name in optional_inputs),
        "findings",
    )


def explode_findings(status: DataFrame) -> DataFrame:
    """Explode the result of `get_drop_status` into one row per finding."""
    return status.selectExpr("drop_id", "inline(findings)")
