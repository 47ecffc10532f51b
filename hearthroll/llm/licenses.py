"""License detection with ordered signature rules, using only Spark SQL expressions.

Text is tokenized on ASCII whitespace and punctuation, and A-Z match case-insensitively. Each document's words are
intersected with the rule keywords once, and only rules with a matching keyword are evaluated.

Null or empty text has no words, no detections and a score of 0. Each input row produces one output row regardless of
its id, and empty input produces no rows. Each text is scanned in full by one task, using memory linear in its length.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthroll.functions.sql import with_columns, literal, literals, over, aggregate_by
from hearthroll.llm.frames import texts_of
from hearthroll.llm.license_rules import CONFIDENCE, Priority, Rule, default_rules
from hearthroll.scale.scratch import materialize

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_OR_LATER_SIGN = rf"\+(?<=(?i:gpl[- ]?v?)\d(?:\.\d)?\+)(?=[{_SEPARATORS}])"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Return each row's ``n_words``, ``detections``, sorted unsuppressed ``labels`` and their highest ``score``.

    A detection has zero-based ``start`` and ``end`` word offsets, its ``rule`` index, ``label`` and ``is_hidden``.
    It is suppressed (``is_hidden``) if it is nested in a detection of equal or higher priority; for the same span and
    priority, the earlier rule takes precedence. ``rules`` defaults to the built-in rules.
    """
    rules = list(rules) or default_rules()
    matches_df = materialize(
        with_columns(
            _match_rules(texts_of(docs), rules), row_no="monotonically_increasing_id()"
        ),
        "matches",
    )
    confidence = literal([CONFIDENCE[priority] for priority in Priority])
    is_reported = "NOT is_hidden AND label IS NOT NULL"
    summary_df = aggregate_by(
        _suppress_nested_detections(_locate_detections(matches_df, rules)),
        ["row_no"],
        detections="sort_array(collect_list(struct(start, end, rule, label, is_hidden)))",
        labels=f"sort_array(collect_set(IF({is_reported}, label, NULL)))",
        score=f"max(IF({is_reported}, {confidence}[priority], 0D))",
    )
    return matches_df.join(summary_df, "row_no", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(detections, array()) AS detections",
        "coalesce(labels, array()) AS labels",
        "coalesce(score, 0D) AS score",
    )


def _match_rules(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each rule that matches a text, count the words in each match and in the preceding gap."""
    rules_by_keyword = defaultdict(list)
    for rule_idx, rule in enumerate(rules):
        for keyword in rule.keywords:
            rules_by_keyword[keyword].append(rule_idx)
    keyword_map = (
        f"map({literals(part for entry in rules_by_keyword.items() for part in entry)})"
    )
    tokenized_df = with_columns(
        texts,
        words=f"regexp_extract_all(lower(text), {literal(f'[^{_SEPARATORS}]+')}, 0)",
    )
    keywords_df = with_columns(
        tokenized_df,
        n_words="bigint(size(words))",
        keywords=f"array_intersect(words, {literal(list(rules_by_keyword))})",
    )
    candidate_rules = f"array_distinct(flatten(transform(keywords, keyword -> {keyword_map}[keyword])))"
    regexes = literal([rule.regex for rule in rules])
    padded = (
        f"regexp_replace(concat(' ', text, ' '), {literal(_OR_LATER_SIGN)}, 'plus')"
    )
    padded = f"IF(contains(text, '+'), {padded}, concat(' ', text, ' '))"
    normalized_df = with_columns(
        keywords_df,
        line=f"IF(size(keywords) = 0, '', regexp_replace({padded}, {literal(f'[{_SEPARATORS}]+')}, ' '))",
        tried=f"transform({candidate_rules}, rule -> struct(rule, {regexes}[rule] AS regex))",
    )

    def count_words(segments: str) -> str:
        return f"transform({segments}, piece -> octet_length(piece) - octet_length(replace(piece, ' ')))"

    lengths = count_words("regexp_extract_all(line, r.regex, 0)")
    gaps = count_words("split(line, r.regex)")
    matches = f"""transform(filter(tried, r -> regexp_like(line, r.regex)),
        r -> struct(r.rule, {lengths} AS lengths, {gaps} AS gaps))"""
    return normalized_df.selectExpr("doc_id", "n_words", f"{matches} AS matches")


def _locate_detections(matches: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    exploded_df = matches.selectExpr("row_no", "inline(matches)").selectExpr(
        "row_no", "rule", "posexplode(arrays_zip(gaps, lengths)) AS (place, step)"
    )
    exploded_df = exploded_df.filter("step.lengths IS NOT NULL").repartition("row_no")
    offsets_df = with_columns(
        exploded_df,
        end=f"sum(step.gaps + step.lengths) {over(['row_no', 'rule'], 'place')}",
    )
    return with_columns(
        offsets_df,
        start="end - step.lengths",
        label=f"string({literal([rule.label for rule in rules])}[rule])",
        priority=f"{literal([int(rule.priority) for rule in rules])}[rule]",
    )


def _suppress_nested_detections(detections: DataFrame) -> DataFrame:
    """Set ``is_hidden`` on detections nested in another of equal or higher priority.

    Sorting by start, longest first, puts every enclosing detection before those it contains. For each priority, a
    running maximum of the end offset over detections of at least that priority is therefore sufficient.
    """
    order_by = "start, end DESC, priority DESC, rule"
    preceding_window = over(
        ["row_no"], order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    max_ends = ", ".join(
        f"max(IF(priority >= {int(priority)}, end, NULL)) {preceding_window}"
        for priority in Priority
    )
    return with_columns(
        detections, is_hidden=f"coalesce(array({max_ends})[priority] >= end, false)"
    )
