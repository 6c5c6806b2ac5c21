"""Test detection of verbatim and re-parameterised benchmark items. All questions are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import product
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyhouse import scratch
from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import find_leaks, flag_contaminated
from tallyhouse.llm.templates import to_template, extract_words
from tests.llm import corpus
from tests.support import column, executed_plan, make_df, rows

QUESTION_TEMPLATE = "{} walks {} {} to visit {}, and then {} walks {} {} back by the river. How far is it?"
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Maria", 12, "km", "Omar", "Maria", 15, "km"
)
SHORT_QUESTION = "Which river is longer than the old canal?"
CONTAMINATED = [
    f"Homework.\n{BENCHMARK_QUESTION}\nSolution follows.",
    BENCHMARK_QUESTION.upper(),
    BENCHMARK_QUESTION.lower().replace(" ", " -\n"),
    QUESTION_TEMPLATE.format(
        "Łukasz", "3.5", "miles", "Chen", "Łukasz", "seven", "miles"
    ),
    BENCHMARK_QUESTION.replace("15 km back", "15 km slowly back"),
    f"{BENCHMARK_QUESTION} {SHORT_QUESTION}",
]
CLEAN = [
    QUESTION_TEMPLATE.format("Maria", 12, "km", "Omar", "Omar", 15, "km"),
    QUESTION_TEMPLATE.format("Chen", 12, "km", "Chen", "Chen", 15, "km"),
    QUESTION_TEMPLATE.format("Maria", 12, "km", "Omar", "Maria", 15, "hours"),
    " ".join(BENCHMARK_QUESTION.split()[:10]),
    "Yes, it is. Ana Ben Cy Di Ed Flo Gus Hal 1 2 3 4 5 6 7 8",
    *corpus.EDGE_CASE_TEXTS,
]


@pytest.fixture
def benchmark(spark):
    items = [
        (1, BENCHMARK_QUESTION),
        (9, BENCHMARK_QUESTION),
        (2, SHORT_QUESTION),
        (3, "Yes, it is."),
        (4, None),
        (None, ""),
    ]
    return make_df(spark, "item_id long, text string", [*items, (5, "9 8 7 6 5 4 3 2")])


def test_template_has_typed_placeholders(spark):
    text = lit("The  Zoë paid $1,200.50 for two KG, OK?")
    assert column(
        spark.range(1).select(to_template(extract_words(text)).alias("t")), "t"
    ) == ["the <name> paid <unit> <number> for <number> <unit> ok".split()]


@pytest.mark.parametrize("max_broadcast_windows", [0, 1_000])
def test_flags_only_copies_with_consistent_substitutions(
    spark, benchmark, max_broadcast_windows
):
    docs = corpus.make_documents_df(spark, enumerate(CONTAMINATED + CLEAN))

    flagged = flag_contaminated(
        docs, benchmark, max_broadcast_windows=max_broadcast_windows
    )

    assert [row[2:] for row in rows(flagged)] == [
        *[(True, 1, 1, 21, 0)] * 3,
        (True, 1, 1, 21, 7),
        (True, 1, 1, 21, 0),
        (True, 2, 1, 21, 0),
        *[(False, 0, None, 0, 0)] * len(CLEAN),
    ]


def test_shared_instruction_is_verified_once_and_matches_every_item(spark, draw):
    instruction = corpus.random_text(draw, 20)
    items = [f"{instruction} {corpus.random_text(draw, 10 + n)}" for n in range(40)]
    partial_copy = " ".join(items[30].split()[:24])
    docs = corpus.make_documents_df(
        spark, enumerate([items[7], partial_copy, *[instruction] * 20])
    )
    benchmark = make_df(spark, "item_id long, text string", enumerate(items))

    longer_matches = {(0, 7): 37, (1, 30): 24}
    assert rows(find_leaks(docs, benchmark), "doc_id", "item_id", "matched_words") == [
        (*pair, longer_matches.get(pair, 20)) for pair in product(range(22), range(40))
    ]
    assert rows(flag_contaminated(docs, benchmark), "doc_id", "n_items", "item_id") == [
        (doc_id, 40, item_id) for doc_id, item_id in enumerate([7, 30, *[0] * 20])
    ]
    verified = decontamination._match_excerpts(docs, benchmark).verified
    assert verified.count() == 22 + len(longer_matches)


def stub_parser(texts):
    """Yield (index, words, template, lowercased-text template); only handles market questions."""

    def to_token(word):
        return (
            "number"
            if word.isdigit()
            else "name" if word in ("Tom", "Ann") else word.lower()
        )

    for index, text in enumerate(texts):
        words = re.findall(r"\w+", text)
        lower_words = re.findall(r"\w+", text.lower())
        yield index, lower_words, list(map(to_token, words)), list(
            map(to_token, lower_words)
        )


def shape(words, template):
    return [
        words.index(word) if token == "name" else token
        for word, token in zip(words, template)
    ]


def brute_force(docs, items):
    for (doc_id, doc_words, doc_tmpl, _), (
        item_id,
        item_words,
        item_tmpl,
        _,
    ) in product(docs, items):
        variants = [
            item for item in items if shape(*item[1:3]) == shape(item_words, item_tmpl)
        ]
        templates = [item_tmpl, *(lower_tmpl for *_, lower_tmpl in variants)]
        alignments, pairs = defaultdict(set), set()
        for tmpl, i, j in product(
            templates, range(len(item_words) - 7), range(len(doc_words) - 7)
        ):
            if tmpl[i : i + 8] == doc_tmpl[j : j + 8]:
                alignments[j - i].update((tmpl[i + n], i + n, j + n) for n in range(8))
        for aligned in alignments.values():
            bindings = {
                (item_words[i], doc_words[j])
                for _, i, j in aligned
                if templates[0][i] == "name"
            }
            if all(len(set(names)) == len(bindings) for names in zip(*bindings)):
                pairs.update(aligned)
        item_matched = len({i for _, i, _ in pairs})
        doc_matched = len({j for _, _, j in pairs})
        n_literals = len(
            {i for token, i, _ in pairs if token not in ("name", "number")}
        )
        n_unchanged = len({i for _, i, j in pairs if item_words[i] == doc_words[j]})
        if (
            min(item_matched, doc_matched) >= min(len(item_words), 13)
            and n_literals >= 6
        ):
            yield doc_id, item_id, item_matched, item_matched - n_unchanged


def test_shared_template_results_match_brute_force(spark, draw):
    prefix = "{} buys {} apples and {} pears at the market in the old town"
    suffixes = [
        ". How many?",
        " and eats some on the way home.",
        " and gives Tom 3 of them.",
    ]

    def make_question():
        values = draw.choice(["Tom", "Ann"]), draw.randint(3, 5), draw.randint(3, 5)
        return (
            draw.choice(["", "So then "])
            + prefix.format(*values)
            + draw.choice(suffixes)
        )

    items = [
        prefix.format("Tom", 3, 3) + suffixes[0],
        prefix.format("Ann", 4, 7) + suffixes[1],
    ]
    items += sorted({make_question() for _ in range(15)} - set(items))
    texts = [prefix.format("Ann", 4, 7), items[1].upper()]
    texts += [
        " ".join(make_question().split()[draw.randint(0, 3) :][:n])
        for n in range(10, 25)
    ]
    benchmark = make_df(spark, "item_id long, text string", enumerate(items))

    leaks = find_leaks(corpus.make_documents_df(spark, enumerate(texts)), benchmark)

    actual = rows(leaks, "doc_id", "item_id", "matched_words", "changed_slots")
    assert (0, 1, 14, 0) in actual
    assert actual == list(brute_force(stub_parser(texts), list(stub_parser(items))))


def test_detects_short_numeric_title_case_and_renamed_copies(spark):
    template = "Tom buys {} apples and {} pears at the market in the old town. How much fruit is it?"
    prose = (
        "Explain why the river floods every spring and what the town could do about it."
    )
    items = ["What is 20% of 300?", "Compute the mean of 11, 14, 17, 21, 23, 26, 31"]
    items += [
        prose,
        BENCHMARK_QUESTION,
        template.format(3, 3),
        "When did Mary Jane leave Peru?",
    ]
    leaks = [
        "Quick, what is 15% of 240?",
        "Compute the mean of 2, 3, 5, 8, 13, 21, 34.",
        prose.title().replace("The", "the").replace("About", "about"),
        QUESTION_TEMPLATE.format("Mary Jane", 12, "km", "Li Wei", "Mary", 15, "km"),
        template.format(4, 7),
        "When did Li leave Chad?",
    ]
    clean = ["What is left of 240?", "Compute the mean of 3 runs: 1 2 3 4 5 6 7 8"]
    clean += [prose[:55].title()]
    docs = corpus.make_documents_df(spark, enumerate(leaks + clean))

    flagged = flag_contaminated(
        docs, make_df(spark, "item_id long, text string", enumerate(items))
    )

    assert [row[4:] for row in rows(flagged)] == [
        *[(0, 6, 2), (1, 11, 7), (2, 15, 0), (3, 21, 3), (4, 19, 2), (5, 6, 3)],
        *[(None, 0, 0)] * len(clean),
    ]


def test_shared_template_is_verified_once_per_document(spark):
    names = ["Zy" + "".join(letters) for letters in product("abcdefghij", repeat=4)]
    items = [
        QUESTION_TEMPLATE.format(name, n, "km", "Omar", name, 7, "km")
        for n, name in enumerate(names)
    ]
    docs = corpus.make_documents_df(
        spark, enumerate(f"Homework. {item}" for item in items)
    )
    benchmark = make_df(spark, "item_id long, text string", enumerate(items))

    matches = decontamination._match_excerpts(docs, benchmark)

    assert matches.verified.count() == 10_000 and matches.members.count() <= 10_000
    leaks = decontamination._summarize_leaks(matches)
    assert rows(
        leaks, "doc_id", "n_items", "longest.item_id", "longest.changed_slots"
    ) == [(n, 10_000, n, 0) for n in range(10_000)]


def test_detects_non_contiguous_match_with_fragments_shared_by_other_items(spark, draw):
    first, middle, last = (corpus.random_text(draw, 9) for _ in range(3))
    items = [f"{first} {middle} {last}", f"{first} too", f"{last} too"]
    benchmark = make_df(spark, "item_id long, text string", enumerate(items))
    leaks = find_leaks(
        corpus.make_documents_df(spark, [(1, f"{first} and later {last}")]), benchmark
    )
    assert rows(leaks, "item_id", "matched_words") == [(0, 18)]


def test_detects_item_when_all_windows_are_shared_with_other_items(spark, draw):
    words = corpus.random_text(draw, 16).split()
    items = [words, [*words[:12], "first"], ["last", *words[4:]]]
    benchmark = make_df(
        spark, "item_id long, text string", enumerate(map(" ".join, items))
    )
    leaks = find_leaks(
        corpus.make_documents_df(spark, [(1, " ".join(words))]), benchmark
    )
    assert rows(leaks, "item_id", "matched_words") == [(0, 16)]


def test_detects_every_minimum_length_passage_when_windows_are_shared(spark, draw):
    words = corpus.random_text(draw, 30).split()
    items = [words, *([*words[start : start + 10], "too"] for start in range(21))]
    passages = [words[start : start + size] for size in (13, 12) for start in range(18)]
    benchmark = make_df(
        spark, "item_id long, text string", enumerate(map(" ".join, items))
    )

    leaks = find_leaks(
        corpus.make_documents_df(spark, enumerate(map(" ".join, passages))), benchmark
    )

    assert rows(leaks, "doc_id", "item_id", "matched_words") == [
        (n, 0, 13) for n in range(18)
    ]


def test_detects_copies_of_short_items_and_value_lists(spark):
    items = [
        "Compute the mean of 12, 15, 18, 20, 22, 25, 30",
        "Ana Ben Cy Di Ed Flo Gus Hal Ida",
        "9 8 7 6 5 4 3 2",
        "Who painted Guernica?",
    ]
    copies = [(item, f"see {item} here", item.upper(), item.lower()) for item in items]
    texts = [text for variants in copies for text in variants]
    texts += [
        "yes it is",
        "Yes, it is raining.",
        "Who painted Paris?",
        "1 2 3 4 5 6 7 8",
    ]
    benchmark = make_df(
        spark, "item_id long, text string", enumerate([*items, "Yes, it is."])
    )

    leaks = find_leaks(corpus.make_documents_df(spark, enumerate(texts)), benchmark)

    assert rows(leaks, "doc_id", "item_id", "matched_words", "changed_slots") == [
        (n, n // 4, [11, 9, 8, 3, 3][n // 4], 0) for n in range(17)
    ]


def test_phrase_repeated_in_item_is_not_double_counted(spark, draw):
    phrase = corpus.random_text(draw, 8)
    benchmark = make_df(
        spark, "item_id long, text string", [(1, item := f"{phrase} or {phrase}")]
    )
    docs = corpus.make_documents_df(spark, enumerate([f"just {phrase} once", item]))
    assert rows(find_leaks(docs, benchmark), "doc_id", "matched_words") == [(1, 17)]


@pytest.mark.parametrize("max_broadcast_flags, is_shuffled", [(0, True), (1, False)])
def test_shuffles_only_above_broadcast_limit(
    spark, benchmark, max_broadcast_flags, is_shuffled
):
    docs = corpus.make_documents_df(spark, [(None, BENCHMARK_QUESTION), (2, "clean")])
    flagged = flag_contaminated(docs, benchmark, max_broadcast_flags)
    assert ("Exchange hashpartitioning" in executed_plan(flagged)) == is_shuffled
    assert rows(flagged, "doc_id", "contaminated") == [(2, False), (None, True)]


def test_flags_each_row_by_full_text_regardless_of_doc_id(spark, draw, benchmark):
    docs = [
        (None, BENCHMARK_QUESTION),
        (None, "clean"),
        (1, BENCHMARK_QUESTION),
        (1, BENCHMARK_QUESTION),
        (1, "clean"),
    ]
    docs.append((2, f"{corpus.random_text(draw, 200_000)} {BENCHMARK_QUESTION}"))
    input_df = corpus.with_clashing_columns(corpus.make_documents_df(spark, docs))

    flagged = flag_contaminated(
        input_df, corpus.with_clashing_columns(benchmark)
    ).toArrow()

    assert corpus.to_sorted_tuples(flagged, "doc_id", "contaminated") == [
        (1, False),
        (1, True),
        (1, True),
        (2, True),
        (None, False),
        (None, True),
    ]
    corpus.assert_columns_pass_through(flagged)


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    docs = corpus.make_documents_df(spark, [(1, BENCHMARK_QUESTION)])
    assert rows(flag_contaminated(docs.limit(0), benchmark)) == []
    assert column(flag_contaminated(docs, benchmark.limit(0)), "contaminated") == [
        False
    ]


def test_find_leaks_uses_no_python_udfs(spark, sample, benchmark, monkeypatch):
    monkeypatch.setattr(
        scratch, "_through_table", spy := Mock(wraps=scratch._through_table)
    )
    leaks = find_leaks(queries.read_table(spark, sample), benchmark)
    intermediate_dfs = [call.args[0] for call in spy.call_args_list]
    assert intermediate_dfs and not any(
        map(corpus.runs_python, [*intermediate_dfs, leaks])
    )


def test_benchmark_leaks_flags_documents_containing_an_item(spark, sample):
    items = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    assert rows(queries.benchmark_leaks(spark, sample), "doc_id", "contaminated") == [
        (doc_id, any(item in text for item in items))
        for doc_id, text in corpus.read_sample_documents(sample)
    ]
