"""Test detection of quoted and re-parameterised benchmark items. All questions are synthetic."""

import random
import re

import pytest

from starbasket.llm import decontamination, jobs
from starbasket.llm.decontamination import (
    LeakCriteria,
    with_contamination,
    drop_contaminated,
)
from tests.brute_force import create_materialized_df
from tests.compare import rows_of
from tests.llm.corpus import (
    documents,
    generate_text,
    read_records,
    with_clashing_columns,
)

QUESTION_TEMPLATE = "{} buys {} {} of rice and gives {} {} to {}. How much rice does {} have left after {} goes home?"
ORIGINAL = QUESTION_TEMPLATE.format("Tom", 12, "kg", 5, "kg", "Sara", "Tom", "Sara")
VARIANT = QUESTION_TEMPLATE.format(
    "Mary Ann", "1,250.5", "pounds", "twenty five", "pounds", "Li", "Mary Ann", "Li"
)
PASSAGE = generate_text("item", 80).split()
BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (None, " ".join(PASSAGE)),
    (3, None),
    (4, ""),
    (5, "Yes it is."),
]
UNITS = ["kg", "miles", "hours", "dollars"]

CONTAMINATED_DOCS = {
    1: f"{generate_text(1, 20)}. {ORIGINAL} {generate_text(2, 20)}",
    2: f"😀 so: {VARIANT}",
    3: ORIGINAL.upper().replace(" ", " \n "),
    4: ORIGINAL.lower().replace(".", ""),
    5: " ".join([generate_text(3, 40_000), *PASSAGE[30:45]]),
    6: " ".join(word for i, word in enumerate(PASSAGE) if i % 10),
    None: ORIGINAL,
}
CLEAN_DOCS = {
    10: QUESTION_TEMPLATE.format("Ann", 3, "miles", 9, "hours", "Bob", "Carl", "Dora"),
    11: " ".join(PASSAGE[:8]),
    12: "Ed buys 3 kg of rice and cooks it. Yes it is.",
    13: None,
    14: "",
}


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_detects_contamination_and_ignores_inconsistent_slot_values(request, session):
    spark = request.getfixturevalue(session)
    rows = [
        *CONTAMINATED_DOCS.items(),
        *CLEAN_DOCS.items(),
        *[(1, CONTAMINATED_DOCS[1])] * 40,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    items = create_materialized_df(spark, BENCHMARK_ITEMS, "item_id long, text string")

    results = with_contamination(docs, items).collect()
    assert len(results) == len(rows) and {
        (row.digest, row.leak) for row in results
    } == {("mine", "mine")}
    assert {row.doc_id for row in results if row.contaminated} == set(CONTAMINATED_DOCS)
    variant = next(row for row in results if row.doc_id == 2)
    assert (variant.item_id, variant.coverage, variant.changed_slots) == (1, 1.0, 5)
    assert variant.text[variant.span_start : variant.span_end] == VARIANT.rstrip("?")
    assert rows_of(drop_contaminated(docs, items)) == rows_of(
        docs.filter("doc_id >= 10")
    )


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [row["text"] for row in read_records(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"] for row in read_records(sample_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = jobs.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(actual.collect()) == expected


def get_matched_item_ids(spark, texts: list[str], items: list[str]) -> list[int | None]:
    benchmark = create_materialized_df(
        spark, list(enumerate(items)), "item_id long, text string"
    )
    results = with_contamination(documents(spark, enumerate(texts)), benchmark)
    return [row.item_id for row in results.orderBy("doc_id").collect()]


def test_matches_short_items_and_unspaced_scripts_and_breaks_ties_by_lowest_id(spark):
    items = [
        "Who wrote The Brothers Karamazov?",
        "小明有12个苹果，给了小红5个，还剩几个？",
        "Yes it is.",
        "42",
    ]
    expected_id_by_text = {
        "Quiz: who wrote the brothers Karamazov, and when?": 0,
        "Who wrote The Brothers Lionheart?": None,
        "请回答小明有30个苹果，给了小红7个，还剩几个呢": 1,
        "小明有很多朋友": None,
        "yes, it is": 2,
        "Yes it is 42.": None,
        "42!": 3,
    }
    assert get_matched_item_ids(spark, list(expected_id_by_text), items * 2) == list(
        expected_id_by_text.values()
    )


def test_common_prefix_does_not_generate_candidate_pairs(spark, monkeypatch):
    hit_counts = []
    original_passages = decontamination._passages
    monkeypatch.setattr(
        decontamination,
        "_passages",
        lambda hits, n: hit_counts.append(hits.count()) or original_passages(hits, n),
    )
    prefix = "which of the following statements is true about"
    items = [f"{prefix} item{'x' * n} {generate_text(n, 6)}" for n in range(100)]
    # The last text only reaches the coverage threshold if the prefix n-grams are counted.
    texts = [
        *(f"{prefix} text {generate_text(~n, 7)}" for n in range(300)),
        items[7],
        " ".join(items[9].split()[:10]),
    ]
    assert get_matched_item_ids(spark, texts, items) == [None] * 300 + [7, 9]
    assert hit_counts[0] < 50


def matches_template(item: str, text: str, cased: bool) -> bool:
    """Return whether n-grams from one span of the text cover most of the item with consistent slot values."""

    def mask_token(token: str) -> str:
        is_slot = {
            "<number>": token.isdigit(),
            "<unit>": token in UNITS,
            "<name>": cased and token.istitle(),
        }
        return next(
            (placeholder for placeholder in is_slot if is_slot[placeholder]), token
        )

    item_tokens = re.findall(r"\w+", item)
    text_tokens = re.findall(r"\w+", text)
    template = list(map(mask_token, item_tokens))
    masked_text = list(map(mask_token, text_tokens))
    for offset in range(len(text_tokens)):
        starts = [
            i
            for i in range(len(item_tokens) - 5)
            if template[i : i + 6] == masked_text[offset + i : offset + i + 6]
        ]
        covered = {start + step for start in starts for step in range(6)}
        bindings = {
            (item_tokens[i], text_tokens[offset + i])
            for i in covered
            if template[i] != item_tokens[i]
        }
        names = [value for _, value in bindings if value.istitle()]
        if len(covered) >= 0.6 * len(item_tokens):
            return (
                len(dict(bindings)) / (len(bindings) + len(names) - len(set(names)))
                >= 0.8
            )
    return False


def test_random_variants_agree_with_reference_template_matcher(spark):
    rng = random.Random(0)
    pools = [["Tom", "Ann", "Li", "Omar"], ["3", "17", "250", "8"], UNITS]

    def render_template(
        template_id: int, slots: list[tuple[int, int]], n_perturbed: int
    ) -> str:
        values = [rng.sample(pool, 4) for pool in pools]
        slot_values = [
            values[pool][index if i >= n_perturbed else rng.randrange(4)]
            for i, (pool, index) in enumerate(slots)
        ]
        return " ".join(
            f"{generate_text((template_id, i), 3).replace(' ', 'q ')}q {value}"
            for i, value in enumerate(slot_values)
        )

    templates = [
        [(rng.randrange(3), rng.randrange(2)) for _ in range(8)] for _ in range(30)
    ]
    items = [
        render_template(template_id, slots, 0)
        for template_id, slots in enumerate(templates[:20])
    ]
    texts = [
        f"{generate_text(n, 9)} so {render_template(n % 30, templates[n % 30], n % 7)} so {generate_text(-n, 9)}"
        for n in range(210)
    ]
    casing_variants = [(item, cased) for item in items for cased in (True, False)]
    expected = {
        n
        for n, text in enumerate(texts)
        for item, cased in casing_variants
        if matches_template(item, text, cased)
    }
    assert 40 < len(expected) < 120

    benchmark = create_materialized_df(
        spark, list(enumerate(items)), "item_id long, text string"
    )
    results = with_contamination(
        documents(spark, enumerate(texts)), benchmark, LeakCriteria(min_quoted=100)
    )
    assert {row.doc_id for row in results.filter("contaminated").collect()} == expected
