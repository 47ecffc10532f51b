"""Evaluate user-defined rules against program names and offices.

Small shared rule sets are inlined into the query plan, which avoids joins and shuffles, uses code generation, and
compiles each regex once per task. Larger and per-drop rule sets stay in DataFrames. They are evaluated once per
distinct program and office, and the results are joined back. Both strategies produce the same results.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row

from hearthroll.errors import InvalidPatternError
from hearthroll.functions.sql import (
    any_of,
    with_columns,
    literal,
    literals,
    aggregate_by,
)
from hearthroll.functions.text import or_empty
from hearthroll.scale.joins import (
    lookup_join,
    null_safe_join,
    materialize_for_broadcast,
)
from hearthroll.scale.parallel import task_count
from hearthroll.schema import get_scope_columns

MAX_INLINE_RULES = 200
IGNORE_CASE = "'(?iu)'"

# Maps each test type to its input column and SQL predicate template.
_MATCH_TEMPLATES = {
    "equals": ("program_name", "{subject} = {operand}"),
    "prefix": ("program_name", "startswith({subject}, {operand})"),
    "program_pattern": ("program_name", "{subject} RLIKE {operand}"),
    "office_pattern": ("office_location", "{subject} RLIKE {operand}"),
}

HAS_BAD_PATTERN = """IF(test IN ('program_pattern', 'office_pattern'),
    try_reflect('java.util.regex.Pattern', 'compile', operand) IS NULL, false)"""


def _build_condition(test: str, operand: str) -> str:
    column, template = _MATCH_TEMPLATES[test]
    return template.format(subject=or_empty(column), operand=operand)


def meets(rule: Row) -> str:
    """Return a SQL predicate for matching a single inline rule."""
    return _build_condition(rule.test, literal(rule.operand))


def matches_any_rule(rules: Iterable[Row]) -> str:
    """Return a SQL predicate for matching any of the inline rules. Exact matches are combined into one IN list."""
    rules = list(rules)
    exact_names = sorted({rule.operand for rule in rules if rule.test == "equals"})
    exact_conditions = (
        [f"{or_empty('program_name')} IN ({literals(exact_names)})"]
        if exact_names
        else []
    )
    return any_of(
        dict.fromkeys(
            [
                *exact_conditions,
                *(meets(rule) for rule in rules if rule.test != "equals"),
            ]
        )
    )


def matches_attached_rule(rows: DataFrame) -> str:
    """Return a SQL predicate for matching ``rule``, for use inside a lambda over the attached rules."""
    applicable_tests = [
        test for test, (column, _) in _MATCH_TEMPLATES.items() if column in rows.columns
    ]
    when_clauses = " ".join(
        f"WHEN '{test}' THEN {_build_condition(test, 'rule.operand')}"
        for test in applicable_tests
    )
    return f"(CASE rule.test {when_clauses} ELSE false END)"


@dataclass(frozen=True)
class RuleSet:
    """A common representation for mask and routing rules.

    Attributes:
        frame: One row per rule: ``rule_no``, ``test`` (null for ignored rules), ``operand``, the rule's output
            columns, and ``drop_id`` for per-drop rules.
        inline: The collected rules if they are shared and few enough to inline into the query plan, else None.
        fallback: The shared rules that apply to drops without rules of their own.
    """

    frame: DataFrame
    inline: list[Row] | None = None
    fallback: "RuleSet | None" = None

    @classmethod
    def load(cls, frame: DataFrame, rule_type: str) -> "RuleSet":
        """Create a rule set, validating the regex patterns of shared rules.

        Per-drop rules are not validated here: an invalid pattern rejects only its drop instead of failing the run.
        """
        if get_scope_columns(frame):
            return cls(frame)
        validated = with_columns(frame, bad_pattern=HAS_BAD_PATTERN)
        rules = validated.take(MAX_INLINE_RULES + 1)
        can_inline = len(rules) <= MAX_INLINE_RULES
        rules_to_check = (
            rules
            if can_inline
            else validated.filter("bad_pattern")
            .orderBy("rule_no")
            .take(MAX_INLINE_RULES)
        )
        invalid_rule_numbers = sorted(
            rule.rule_no for rule in rules_to_check if rule.bad_pattern
        )
        if invalid_rule_numbers:
            raise InvalidPatternError(
                f"Invalid regular expression in {rule_type} rule {', '.join(map(str, invalid_rule_numbers))}"
            )
        return cls(frame, rules if can_inline else None)

    @property
    def scope(self) -> list[str]:
        """The key columns that scope these rules; empty for shared rules."""
        return get_scope_columns(self.frame)

    @property
    def is_empty(self) -> bool:
        """Whether this is a shared rule set with no rules."""
        return self.inline == []

    @property
    def needs_fallback(self) -> bool:
        """Whether some rows may have no rules to evaluate."""
        return self.is_empty or bool(self.scope)

    def or_else(self, fallback: "RuleSet") -> "RuleSet":
        """Return a rule set that uses ``fallback`` wherever no rules are defined."""
        if self.scope:
            return replace(self, fallback=fallback)
        return fallback if self.is_empty else self

    def attach(self, rows: DataFrame, output_column: str = "rules") -> DataFrame:
        """Add an array column of the rules in scope for each row. Each array holds the contents of one rule file."""
        rule_fields = self.frame.drop(*self.scope)
        collect_expr = f"collect_list(struct({', '.join(rule_fields.columns)}))"
        if self.inline is not None:
            rules_literal = literal(
                {name: rule[name] for name in rule_fields.columns}
                for rule in self.inline
            )
            return with_columns(
                rows,
                **{
                    output_column: f"CAST({rules_literal} AS array<{rule_fields.schema.simpleString()}>)"
                },
            )
        if not self.scope:
            return rows.withColumn(
                output_column, self.frame.selectExpr(collect_expr).scalar()
            )
        joined = rows.join(
            aggregate_by(self.frame, self.scope, _own=collect_expr), self.scope, "left"
        )
        joined = (
            self.fallback.attach(joined, "_fallback")
            if self.fallback
            else with_columns(joined, _fallback="array()")
        )
        return with_columns(
            joined, **{output_column: "coalesce(_own, _fallback)"}
        ).drop("_own", "_fallback")

    def decide(
        self,
        rows: DataFrame,
        match_columns: Sequence[str],
        evaluate: Callable[[DataFrame], DataFrame],
        export: DataFrame | None,
    ) -> DataFrame:
        """Add the columns that ``evaluate`` derives from the attached rules, once per distinct ``match_columns`` key.

        If given, ``export`` supplies the keys. It must contain all of them and should be cheaper to compute than
        ``rows``. Per-drop data is bounded by the worksheet row limit, so only shared rules need a skew-aware join.
        """
        join_keys = [*self.scope, *match_columns]
        distinct_keys = (
            (rows if export is None else export).select(*join_keys).distinct()
        )
        # The keys are small but expensive to evaluate. Repartition so Spark does not process them in a single task.
        results = evaluate(
            self.attach(distinct_keys.repartition(task_count(rows.sparkSession)))
        ).drop("rules")
        if self.scope:
            return null_safe_join(rows, results, join_keys, "left")
        return lookup_join(
            rows, materialize_for_broadcast(results), join_keys, rows.columns, export
        )

    def matches(self, programs: DataFrame) -> DataFrame:
        """Return one row per program and matching rule. Unmatched programs appear once, with null rule columns.

        Pass distinct programs, not enrollments.
        """
        matching_rules = (
            f"inline_outer(filter(rules, rule -> {matches_attached_rule(programs)}))"
        )
        return self.attach(programs).selectExpr(*programs.columns, matching_rules)
