import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm import near_duplicates, queries
from linkrank.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from linkrank.llm.probminhash import Shingles
from tests.llm.support import (
    column,
    connect_corpus_database,
    document_table,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import table


def weighted_shingles(text, width=5):
    words = re.findall(r"[^\W_]+", text.lower())
    shingle_counts = Counter(
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    )
    return {
        shingle: 1 + math.log(count)
        for shingle, count in shingle_counts.items()
        if shingle
    }


def probability_jaccard(x, y):
    all_keys = x.keys() | y.keys()
    weight_pair_counts = Counter((x[i], y[i]) for i in x.keys() & y.keys())
    return sum(
        count / sum(max(x.get(j, 0) / x_i, y.get(j, 0) / y_i) for j in all_keys)
        for (x_i, y_i), count in weight_pair_counts.items()
    )


def brute_force_classes(texts):
    shingles = list(map(weighted_shingles, texts))
    classes = np.arange(len(texts))
    for a, b in combinations(range(len(texts)), 2):
        if (
            texts[a] == texts[b]
            or probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-12
        ):
            classes[classes == classes[[a, b]].max()] = classes[[a, b]].min()
    return classes.tolist()


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_similarity_bounds_and_estimates_agree_with_probability_jaccard():
    rng = random.Random(0)
    texts = [
        " ".join(str(int(rng.paretovariate(0.5))) for _ in range(n))
        for n in (1, 9, 60, 400)
    ]
    shingles = Shingles(pa.array(texts), 1)
    signatures = shingles.signatures(8192)
    for a, b in combinations(range(len(texts)), 2):
        exact = probability_jaccard(
            weighted_shingles(texts[a], 1), weighted_shingles(texts[b], 1)
        )
        assert shingles.similarity(a, b) == pytest.approx(exact)
        assert shingles.upper_bounds(a, np.array([b]))[0] >= exact
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(exact, abs=0.02)


def test_signature_samples_shingles_in_proportion_to_weight():
    shingles = Shingles(pa.array(["rare " + "often " * 20]), 1)
    slot_fraction = np.mean(
        shingles.signatures(8192)[0] == shingles.hashes[shingles.weights.argmax()]
    )
    assert slot_fraction == pytest.approx(
        (1 + math.log(20)) / (2 + math.log(20)), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "one", generate_prose(1, 7), generate_prose(2, 3000)]
    unbatched_signatures = [
        Shingles(pa.array([text]), 5).signatures(64)[0].tolist() for text in texts
    ]
    assert Shingles(pa.array(texts), 5).signatures(64).tolist() == unbatched_signatures


def test_large_near_duplicate_group_skips_block_comparisons(spark, monkeypatch):
    captured_tiles = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args)) or captured_tiles[0],
    )
    texts = [
        apply_random_edits(generate_prose(0, 200), seed, 1) for seed in range(1500)
    ]
    assert (
        column(drop_near_duplicates(document_table(spark, texts)), "text") == texts[:1]
    )
    assert captured_tiles[0].count() == 0


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_prose(0, 400_000)
    at_threshold = "a b c d e f g h i j k l"
    expected_rows = [
        (1, None),
        (3, "?"),
        (4, "!"),
        (5, long_text),
        (7, "same"),
        (9, "Short text"),
        (9, "other"),
    ]
    expected_rows += [
        (None, "no id"),
        (10, f"{at_threshold} m"),
        (12, long_text[:3000] + generate_prose(1, 3000)),
    ]
    duplicate_rows = [
        (2, ""),
        (6, long_text + " more"),
        (7, "same"),
        (None, "short  TEXT!"),
        (None, "no id"),
    ]
    duplicate_rows += [(11, f"{at_threshold} n")]
    df = table(spark, duplicate_rows + expected_rows, "doc_id BIGINT, text STRING")
    df = with_conflicting_columns(
        df, "class", "class_id", "fingerprint", "kept", "node", "id"
    )
    result_df = drop_near_duplicates(df)
    assert result_df.columns == df.columns
    assert Counter(map(tuple, result_df.collect())) == Counter(
        row + ("mine",) * 6 for row in expected_rows
    )


def test_empty_input_returns_empty_result(spark):
    marked_df = mark_near_duplicates(
        with_conflicting_columns(document_table(spark, []), "kept")
    )
    assert marked_df.collect() == [] and dict(marked_df.dtypes)["kept"] == "boolean"


def test_near_duplicate_classes_query_matches_brute_force(spark, small_data):
    documents = connect_corpus_database(small_data).sql(
        "SELECT doc_id, text FROM documents ORDER BY 1"
    )
    ids, texts = zip(*documents.fetchall())
    expected = [ids[representative] for representative in brute_force_classes(texts)]
    assert (
        column(queries.near_duplicate_classes(spark, small_data), "class_id")
        == expected
    )
