"""Tests for source mixing targets and curriculum schedules."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from tests.llm import corpus
from tests.llm.corpus import collect_dicts, make_document, generate_text, split_words
from tillflow.llm.mixing import Schedule, mix_curriculum
from tillflow.llm.queries import mixture_plan


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        scale = remaining_budget / sum(weights.values())
        capped = [
            name for name, weight in weights.items() if weight * scale > 2 * sizes[name]
        ]
        if not capped:
            return targets | {name: weight * scale for name, weight in weights.items()}
        for name in capped:
            targets[name] = 2 * sizes[name]
            del weights[name]


def test_each_source_is_within_half_a_document_of_target(spark, tmp_path):
    rng = random.Random(0)
    sources = ["a", "B", "é", "￮", "😀", None, *["hot"] * 4]
    rows = [
        make_document(
            n, generate_text(n, rng.randrange(200)), source=rng.choice(sources)
        )
        for n in range(600)
    ]
    rows += [*corpus.edge_case_documents(), make_document(700, "", source="no words")]
    plan = collect_dicts(
        mixture_plan(spark, corpus.write_table(tmp_path / "first", rows))
    )

    source_by_doc = {
        (row["doc_id"], len(split_words(row["text"]))): row["source"] for row in rows
    }
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    assert len(plan) == len(rows)
    for source, target in reference_targets(sizes).items():
        source_rows = [
            row for row in plan if source_by_doc[row["doc_id"], row["size"]] == source
        ]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )

    rng.shuffle(rows)
    assert (
        collect_dicts(mixture_plan(spark, corpus.write_table(tmp_path / "again", rows)))
        == plan
    )


def test_curriculum_order_follows_schedule_integrals(spark, nothing_fits_broadcast):
    schedules = {"fading": Schedule((2, 0)), None: Schedule((0, 0, 4))}
    integrals = {
        "fading": lambda t: 2 * t - t * t,
        None: lambda t: 4 * max(0, t - 0.5) ** 2,
    }
    sources = zip(range(900), cycle([*schedules, "unlisted"]))
    docs_df = corpus.create_dataframe(
        spark,
        [make_document(n, generate_text(n, 10), source=name) for n, name in sources],
    )
    mixed = collect_dicts(
        mix_curriculum(docs_df, schedules, budget_share=1, carry=docs_df.columns)
    )

    scheduled, unused = mixed[:900], mixed[900:]
    assert [(row["source"], row["position"]) for row in unused] == [
        ("unlisted", None)
    ] * 300
    consumed_words = Counter()
    for row, end in zip(scheduled, accumulate(row["size"] for row in scheduled)):
        target_words = 4500 * integrals[row["source"]](row["progress"])
        assert target_words == pytest.approx(consumed_words[row["source"]] + 5)
        assert row["epoch"] == consumed_words[row["source"]] // 3000
        assert row["position"] == pytest.approx(end - 5, abs=5.001)
        consumed_words[row["source"]] += 10
    corpus.assert_extra_columns_preserved(mixed, replaced=["Size", "position"])


@pytest.mark.parametrize("weights", [(1,), (0, 0), (2, -1)])
def test_schedule_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="schedule"):
        Schedule(weights)
