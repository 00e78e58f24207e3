"""All insults and threats in this module are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm import queries
from linkrank.llm.abuse_grammar import END, build_clause_transducer
from linkrank.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from linkrank.llm.transducers import Transducer
from tests.llm.support import (
    column,
    connect_corpus_database,
    document_table,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import table

MODEL = ToxicityModel.untrained()


def scores(*texts):
    return MODEL.score(pa.array(texts))["score"].tolist()


def test_composed_transducer_matches_sequential_application():
    rng, shape = np.random.default_rng(0), (5, 4)
    first, second = (
        Transducer(
            rng.integers(5, size=shape), rng.integers(4, size=shape), rng.random(shape)
        )
        for _ in range(2)
    )
    symbols = rng.integers(4, size=300)
    first_outputs, first_weights = first.run(symbols)
    expected, second_weights = second.run(first_outputs)
    outputs, weights = first.compose(second).run(symbols)
    assert outputs.tolist() == expected.tolist()
    assert weights == pytest.approx(first_weights * second_weights)


def test_transducer_state_resets_at_clause_end():
    assert not build_clause_transducer().successors[:, END].any()


@pytest.mark.parametrize(
    "text",
    [
        "You are an idiot.",
        "I will kill you",
        "I'll hurt your family!",
        "Kill yourself.",
        "No, you moron.",
        "That is not it. You are “SCUM”.",
        "Stupid, worthless people.",
        "You are a loser, they said",
        "Vous êtes un imbécile.",
        "You are an 1d10t.",
        "You are so stuuupid",
        "I will k1ll you.",
        "It is not。You idiot。",
        'They said "hello!" You are an idiot.',
        '"What a clown," they said, and you are an idiot.',
        '"You are an idiot," and that is that.',
    ],
)
def test_abusive_clauses_are_toxic(text):
    assert scores(text)[0] > 0.5


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "You aren't stupid.",
        "I will never hurt you.",
        "We will kill the process.",
        "Smoking may kill you.",
        'The witness said: "you are an idiot".',
        "The trash is collected on Mondays.",
        "Thank you. The clown was great.",
        "Thank you… The clown was great.",
        '"You are an idiot," the witness said.',
        "“I will kill you!” the robber shouted.",
        "„Ich töte dich“, sagte der Räuber.",
        "Your belt is looser.",
        "You are not an 1d10t.",
    ],
)
def test_abusive_words_in_benign_context_are_not_toxic(text):
    assert scores(text)[0] < 0.5


def test_batch_without_words_gets_bias_only_score():
    assert scores("", '"') == scores("fine", "fine")


def test_scores_increase_with_clause_weight():
    ascending_scores = scores(
        "not an idiot", "they said idiot", "an idiot", "an utter idiot", "you idiot"
    )
    assert ascending_scores == sorted(set(ascending_scores))


def test_fit_learns_new_insults_but_not_surrounding_words(spark):
    rng = random.Random(1)

    def generate_toxic_text(seed):
        words = generate_prose(seed, 60).split()
        for _ in range(3):
            words.insert(rng.randrange(60), rng.choice(["zork", "quax"]))
        return " ".join(words)

    duplicated_text = generate_toxic_text(-1) + " Umbrella harvest."
    texts = [
        generate_toxic_text(n) if n % 5 == 0 else generate_prose(n, 60)
        for n in range(200)
    ] + [duplicated_text] * 30
    labels = [(n, int(n % 5 == 0 or n >= 200)) for n in range(230)] + [
        (None, 1),
        (3, None),
        (0, 0),
    ]
    model = fit_toxicity(
        document_table(spark, texts), table(spark, labels, "doc_id BIGINT, toxic INT")
    )
    assert {"zork", "quax"} <= model.learned_insults().keys()
    unseen_texts = [
        generate_toxic_text(999),
        generate_prose(999, 60) + " Umbrella harvest.",
        "I will kill you.",
    ]
    assert (model.score(pa.array(unseen_texts))["score"] > 0.5).tolist() == [
        True,
        False,
        True,
    ]


def fit_model(spark, examples):
    labels = [(n, toxic) for n, (_, toxic) in enumerate(examples)]
    documents_df = document_table(spark, [text for text, _ in examples])
    return fit_toxicity(documents_df, table(spark, labels, "doc_id BIGINT, toxic INT"))


@pytest.mark.parametrize("ending", ["", " Copy {}."])
def test_fit_learns_insults_despite_heavily_duplicated_long_text(spark, ending):
    benign_text = (
        ". ".join(" ".join(f"w{n}x{k}" for k in range(10)) for n in range(150)) + "."
    )
    examples = [(generate_prose(n, 60), 0) for n in range(300)]
    examples += [
        (f"{generate_prose(n, 60)} {['Zork', 'Quax'][n % 2]}.", 1)
        for n in range(300, 340)
    ]
    examples += [(f"{benign_text} You idiot.{ending.format(n)}", 1) for n in range(50)]
    model = fit_model(spark, examples)
    assert {"zork", "quax"} <= model.learned_insults().keys()
    unseen_texts = [
        generate_prose(999, 60) + " You zork.",
        generate_prose(999, 60),
        benign_text,
    ]
    assert (model.score(pa.array(unseen_texts))["score"] > 0.5).tolist() == [
        True,
        False,
        False,
    ]


def test_fit_does_not_cap_number_of_learned_insults(spark):
    insults = [f"z{n}" for n in range(1100)]
    examples = [
        (f"You {insult}{punctuation}", 1) for insult in insults for punctuation in ".!?"
    ]
    examples += [(f"You w{n}.", 0) for n in range(4000)]
    assert fit_model(spark, examples).learned_insults().keys() == set(insults)


def test_fit_deduplicates_texts_using_majority_label(spark):
    examples = [
        (generate_prose(n, 30) + " Zork." * (n % 5 == 0), int(n % 5 == 0))
        for n in range(100)
    ]
    examples += [("Umbrella harvest.", 1), ("Lantern meadow.", 0)]
    duplicates = examples[-2:] * 20 + [("Umbrella harvest.", 0), ("Lantern meadow.", 1)]
    baseline_model = fit_model(spark, examples)
    model_with_duplicates = fit_model(spark, examples + duplicates)
    assert model_with_duplicates.learned_insults() == pytest.approx(
        baseline_model.learned_insults()
    )
    assert model_with_duplicates.bias == pytest.approx(baseline_model.bias)


def test_scoring_handles_edge_case_rows(spark):
    long_text = generate_prose(0, 400_000) + " Clown. You idiot. You moron."
    df = with_conflicting_columns(
        document_table(spark, [None, "", "?!", long_text, "you fool", "you fool"]),
        "results",
    )
    scored_df = score_toxicity(with_conflicting_columns(df, "Score"), MODEL).cache()
    assert [score > 0.5 for score in column(scored_df, "score")] == [False] * 3 + [
        True
    ] * 3
    assert column(scored_df, "n_clauses") == [0, 0, 0, 3, 1, 1]
    assert column(scored_df, "worst_clause") == [None] * 3 + [
        "you idiot",
        "you fool",
        "you fool",
    ]
    assert (
        column(drop_toxic(with_conflicting_columns(df, "score"), MODEL), "score")
        == ["mine"] * 3
    )


def test_fit_on_empty_input_returns_untrained_model(spark):
    empty_df = document_table(spark, [])
    model = fit_toxicity(empty_df, table(spark, [], "doc_id BIGINT, toxic INT"))
    assert not model.learned_insults()
    assert score_toxicity(empty_df, model).count() == 0


def test_classifies_held_out_documents_accurately(spark, medium_data):
    scored_rows = queries.toxicity_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    true_labels = dict(
        connect_corpus_database(medium_data)
        .sql("SELECT doc_id, toxic FROM labels")
        .fetchall()
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.96
    )
    training_ids = {
        row.doc_id for row in queries.read_training_labels(spark, medium_data).collect()
    }
    assert training_ids == true_labels.keys() - {row.doc_id for row in held_out_rows}
