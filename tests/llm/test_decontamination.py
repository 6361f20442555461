"""Test detection of verbatim and modified benchmark items. All questions are synthetic."""

from __future__ import annotations

import pytest

from playstar.llm import decontamination, queries
from tests.compare import assert_rows_equal, records_of, collect_rows
from tests.llm import made_up
from tests.llm.made_up import documents, random_text
from tests.made_up import frame

QUESTION = (
    "{0} carries {2} {4} of flour to the mill, where {1} takes {3} {4} from {5} and then gives "
    "{2} {4} back. How much does {6} owe to {7} in the end?"
)
ORIGINAL = QUESTION.format("Tom", "Ida", "12", "5", "kg", "Tom", "Ida", "Tom")
FIGURES = "1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610"
BENCHMARK = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, "which planet has the longest day"),
    (3, FIGURES),
    (4, "too short"),
    (5, None),
    (None, random_text("item", 20)),
]
# Test cases: (passage, expected item IDs, expected reparameterised flag).
PASSAGES = [
    (ORIGINAL, [1], False),
    (ORIGINAL.lower(), [1], False),
    (ORIGINAL.upper().replace(" ", " |\n "), [1], False),
    (ORIGINAL.replace("takes", "grabs"), [1], False),
    (
        QUESTION.format("Zoë", "Raj", "1,250.5", "six", "pounds", "Zoë", "Raj", "Zoë"),
        [1],
        True,
    ),
    (QUESTION.format("Zoë", "Raj", "7", "6", "pounds", "Eve", "Max", "Lou"), [], False),
    (QUESTION.format("Zoë", "Zoë", "7", "6", "pounds", "Zoë", "Zoë", "Zoë"), [], False),
    (" ".join(ORIGINAL.split()[:10]), [], False),
    (f"which planet has the longest day? {FIGURES}", [2, 3], False),
    (" ".join(map(str, range(100, 140))), [], False),
    ("too short", [], False),
    (f"{random_text('long', 40_000)} {ORIGINAL * 50}", [1], False),
]


@pytest.mark.parametrize("broadcast_limit", [10_000, 0], ids=["broadcast", "shuffled"])
def test_flags_contamination_without_false_positives(
    far_spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_limit)
    rows = [
        (n, f"{random_text(n, 30)} {case[0]} {random_text(-n, 30)}")
        for n, case in enumerate(PASSAGES)
    ]
    expected = [
        (n, bool(item_ids), item_ids, reparameterised)
        for n, (_, item_ids, reparameterised) in enumerate(PASSAGES)
    ]
    rows += [
        *made_up.edge_case_rows(),
        (None, ORIGINAL),
        (9003, ORIGINAL),
        *[(50, random_text("item", 20))] * 2,
    ]
    expected += [(doc_id, False, [], False) for doc_id, _ in made_up.edge_case_rows()]
    expected += [
        (None, True, [1], False),
        (9003, True, [1], False),
        *[(50, True, [], False)] * 2,
    ]

    docs_df, extra_cols = made_up.with_clashing_columns(
        documents(far_spark, rows), "contaminated"
    )
    benchmark_df = frame(far_spark, "item_id bigint, text string", BENCHMARK)
    result = decontamination.flag_contaminated(
        docs_df, benchmark_df.selectExpr("*", "1 AS key")
    ).toArrow()
    assert_rows_equal(
        result.select(["doc_id", "contaminated", "item_ids", "reparameterised"]),
        expected,
    )
    made_up.assert_columns_unchanged(result, extra_cols)


def test_detects_reparameterised_questions_with_many_values(spark):
    format_question = (
        "{} ran {} {unit} in {} minutes. How many {} in {} minutes?".format
    )
    other_numbers = ", ".join(map(str, range(100, 114)))
    items = [
        (1, format_question("Tom", 5, 20, "km", 60, unit="km")),
        (2, f"add up {FIGURES}"),
        (3, f"{FIGURES}: what follows?"),
    ]
    passages = [
        (format_question("Ida", 7, 30, "miles", 90, unit="miles"), [1], 1.0),
        (format_question("Ida", 7, 30, "dollars", 90, unit="miles"), [], 0.0),
        (f"add up {other_numbers}", [2], 1.0),
        (f"{other_numbers}: what follows?", [3], 1.0),
        (f"see pages {other_numbers} for more", [], 0.0),
    ]
    rows = [
        (n, f"{random_text(n, 30)} {case[0]} {random_text(-n, 30)}")
        for n, case in enumerate(passages)
    ]
    benchmark_df = frame(spark, "item_id bigint, text string", items)
    result_df = decontamination.flag_contaminated(documents(spark, rows), benchmark_df)
    assert_rows_equal(
        result_df.select("doc_id", "item_ids", "coverage", "reparameterised"),
        [
            (n, item_ids, coverage, bool(item_ids))
            for n, (_, item_ids, coverage) in enumerate(passages)
        ],
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    benchmark_df = frame(spark, "item_id bigint, text string", BENCHMARK)
    flagged_df = decontamination.flag_contaminated(
        documents(spark, [(1, ORIGINAL)]), benchmark_df.limit(0)
    )
    assert_rows_equal(flagged_df.select("contaminated", "coverage"), [(False, 0.0)])
    assert (
        decontamination.flag_contaminated(documents(spark, []), benchmark_df).count()
        == 0
    )


def test_query_flags_all_verbatim_matches_and_few_other_documents(spark, data_dirs):
    items = [item.text for item in records_of(data_dirs["sf0.01"], "benchmark")]
    docs = records_of(data_dirs["sf0.01"], "documents")
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    result_df = queries.benchmark_contamination(spark, data_dirs["sf0.01"])
    flags_by_id = dict(collect_rows(result_df.select("doc_id", "contaminated")))
    assert len(flags_by_id) == len(docs) and all(
        flags_by_id[doc_id] for doc_id in verbatim_ids
    )
    assert 0 < len(verbatim_ids) <= sum(flags_by_id.values()) <= 1.3 * len(verbatim_ids)
