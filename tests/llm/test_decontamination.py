"""All questions and answers in this module are synthetic test data."""

import random

import pyarrow as pa

from linkrank.llm import queries
from linkrank.llm.decontamination import (
    Benchmark,
    WindowAutomaton,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    assert_matches_sql,
    column,
    connect_corpus_database,
    document_table,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import executed_plan, table

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def test_automaton_matches_brute_force():
    rng = random.Random(0)
    # Use a vocabulary larger than the automaton's alphabet so that some words map to the same symbol.
    vocabulary = [f"w{n}" for n in range(300)]
    sample_words = ["w0", "w127", "w254", "w1", "unknown"]
    items = [vocabulary] + [
        rng.choices(sample_words[:4], k=rng.randrange(2, 7)) for _ in range(8)
    ]
    texts = [rng.choices(sample_words, k=rng.randrange(30)) for _ in range(300)]
    automaton = WindowAutomaton(range(len(items)), pa.array(map(" ".join, items)), 4)
    result = automaton.scan(pa.array(map(" ".join, texts)))
    for text, item_ids, spans in zip(texts, result["item_ids"], result["spans"]):
        expected_hits = {
            (item_id, start + k)
            for item_id, item in enumerate(items)
            for window in (item[n : n + 4] for n in range(max(len(item) - 3, 1)))
            for start in range(len(text))
            if text[start : start + len(window)] == window
            for k in range(len(window))
        }
        assert item_ids == sorted({item_id for item_id, _ in expected_hits})
        assert [n for span in spans for n in range(*span[:2])] == sorted(
            {n for _, n in expected_hits}
        )


def test_span_offsets_refer_to_original_text(spark):
    items = [("q1", "Which café lies on the left bank?", "the Blue Heron")]
    schema = "item_id STRING, question STRING, answer STRING"
    benchmark = Benchmark(table(spark, items, schema), ["question", "answer"], window=5)
    text = "Größe 東京 😀: WHICH   café,\nlies on -- the left... no. It is (The blue HERON)!"
    result_df = find_contamination(document_table(spark, [text]), benchmark)
    row = result_df.first()
    passages = [text[span.start : span.end] for span in row.spans]
    assert passages == ["WHICH   café,\nlies on -- the left", "The blue HERON"]
    assert (row.n_words, row.n_hit, row.item_ids) == (15, 9, ["q1"])
    assert "Exchange" not in executed_plan(result_df)


def test_partitioned_benchmark_matches_unpartitioned(spark):
    words = generate_prose(0, 200).split()
    items_df = table(
        spark,
        [(n, " ".join(words[n : n + 12])) for n in range(0, 150, 9)],
        ITEMS_SCHEMA,
    )
    df = document_table(
        spark, [" ".join(words), " ".join(words[5:40] + words[90:]), generate_prose(1)]
    )
    unpartitioned = Benchmark(items_df)
    partitioned = Benchmark(items_df, max_automaton_text=500)
    assert unpartitioned.parts == 1 and partitioned.parts > 2
    results = [
        sorted(find_contamination(df, benchmark).collect())
        for benchmark in (unpartitioned, partitioned)
    ]
    assert results[0] == results[1]


def test_handles_edge_case_rows_and_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "red fox"),
        (4, "red fox"),
        (None, "owl"),
    ]
    benchmark = Benchmark(table(spark, items, ITEMS_SCHEMA))
    texts = [
        None,
        "",
        generate_prose(0, 400_000) + " Red fox",
        "an owl",
        "an owl",
        "red",
        "fox",
    ]
    df = with_conflicting_columns(
        document_table(spark, texts), "scan", "spans", "n_hit"
    )
    result_df = find_contamination(df, benchmark)
    assert column(result_df, "n_hit") == [0, 0, 2, 1, 1, 0, 0]
    assert column(result_df, "item_ids") == [[], [], [4], [], [], [], []]
    assert column(drop_contaminated(df, benchmark), "spans") == ["mine"] * 4
    assert find_contamination(document_table(spark, []), benchmark).collect() == []
    assert drop_contaminated(
        df, Benchmark(table(spark, [], ITEMS_SCHEMA))
    ).count() == len(texts)


def test_benchmark_overlap_query_matches_sql(spark, medium_data):
    result_df = queries.benchmark_overlap(spark, medium_data)
    assert_matches_sql(
        result_df, connect_corpus_database(medium_data), queries.BENCHMARK_OVERLAP_SQL
    )
    assert result_df.filter("contaminated").count() > 0
