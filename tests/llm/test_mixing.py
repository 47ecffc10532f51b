from collections import Counter

import pytest

from hearthroll.llm.mixing import count_copies, mix_sources, plan_mix
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    split_on_whitespace,
)


def reference_mixing_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = set()
    while uncapped := [source for source in sizes if source not in capped]:
        budget_per_weight = (
            budget - max_epochs * sum(sizes[source] for source in capped)
        ) / sum(weights[source] for source in uncapped)
        over_cap = {
            source
            for source in uncapped
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            break
        capped |= over_cap
    return {
        source: (
            max_epochs * size
            if source in capped
            else budget_per_weight * weights[source]
        )
        for source, size in sizes.items()
    }


@pytest.mark.parametrize("budget_share", [0.4, 1.5, 3.0])
def test_targets_follow_weights_and_redistribute_excess_budget(spark, budget_share):
    source_order = ["", "B", "a", "wordless", "é", "～", "😀", None]
    sources = [source for source in source_order if source != "wordless"]
    rows = [(*row, sources[i % 7]) for i, row in enumerate(make_edge_case_documents())]
    rows += [(i, make_random_text(i, 400 * i), sources[i % 7]) for i in range(14)]
    rows += [(20, " ", "wordless")]
    sizes = {
        source: sum(
            len(split_on_whitespace(text))
            for _, text, doc_source in rows
            if doc_source == source
        )
        for source in source_order
    }
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(source_order)}
    targets = reference_mixing_targets(
        sizes, weights, budget_share * sum(sizes.values()), 2
    )

    docs = make_documents_df(spark, rows)
    result_rows = count_copies(
        docs, plan_mix(docs, (5, 2, 1), budget_share, 2)
    ).collect()
    assert Counter(
        (row.doc.doc_id, row.doc.text, row.source) for row in result_rows
    ) == Counter(rows)
    for row in result_rows:
        assert (row.size, row.source_size) == (
            len(split_on_whitespace(row.doc.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.rate) < 1 and row.copies <= 2


def test_mix_meets_targets_regardless_of_partitioning_and_join_strategy(
    spark, set_conf
):
    rows = [
        (i, make_random_text(i, 10), ["web", "web", "books", "spam"][i % 4])
        for i in range(4000)
    ]
    docs = make_documents_df(spark, rows)
    plan = plan_mix(docs, {"web": 1, "books": 2})
    mixed_rows = collect_multiset(
        mix_sources(docs, plan), "doc_id", "source", "copy_no"
    )
    source_counts = Counter(source for _, source, _ in mixed_rows)
    assert source_counts == pytest.approx(
        {"web": 4000 / 3, "books": 8000 / 3}, rel=0.05
    )
    assert max(mixed_rows.values()) == 1 and mix_sources(docs, plan).columns == [
        *docs.columns,
        "copy_no",
    ]

    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        collect_multiset(
            mix_sources(docs.repartition(7), plan), "doc_id", "source", "copy_no"
        )
        == mixed_rows
    )
    assert (
        collect_multiset(mix_sources(docs, plan, seed=1), "doc_id", "source", "copy_no")
        != mixed_rows
    )


def test_empty_input_returns_no_rows_and_negative_weights_raise(spark):
    docs = make_documents_df(spark, [])
    assert mix_sources(docs, plan_mix(docs, (1,))).count() == 0
    with pytest.raises(ValueError):
        plan_mix(docs, {"web": -1})
