import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from linkrank.llm.batches import slice_by_bytes, map_texts, with_struct_fields
from linkrank.llm.toxicity import ToxicityModel
from linkrank.llm.words import BoundedCache, TokenizedTexts


@settings(deadline=None, database=None)
@given(st.lists(st.text(st.sampled_from("aZ9 _.\n\0é東@[`{"), max_size=20), max_size=6))
def test_tokenization_matches_reference_regex(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    for text, start, stop in zip(texts, tokenized.offsets, tokenized.offsets[1:]):
        expected = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        assert tokenized.spell(start, stop) == " ".join(expected)


def test_batches_are_balanced_by_bytes_without_splitting_large_items():
    slices = list(slice_by_bytes(np.array([4, 4, 4, 50, 1, 9, 1]), 10))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 4), slice(4, 6), slice(6, 7)]


def test_full_cache_retains_oldest_keys_and_returns_correct_values():
    cache, cache_misses = BoundedCache(capacity=4), []

    def compute_lengths(keys):
        cache_misses.extend(keys)
        return list(map(len, keys))

    for keys in (["a", "bb"], ["ccc", "d"], ["ee", "a"], ["bb", "ccc"]):
        assert cache.values(keys, compute_lengths) == list(map(len, keys))
    assert cache_misses == ["a", "bb", "ccc", "d", "ee", "ccc"]


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys, pyarrow; sys.modules['linkrank'] = None; "
        "print(pickle.load(sys.stdin.buffer)(pyarrow.array(['fine']))['n_clauses'])"
    )
    pickled = cloudpickle.dumps(ToxicityModel.untrained().score)
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path
    )
    assert stdout.strip() == b"[0]"


def test_invalid_utf8_is_passed_to_tasks_as_replacement_character(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    echo = map_texts(
        spark, lambda texts: {"seen": texts.to_pylist()}, "seen STRING", "text"
    )
    assert (
        with_struct_fields(invalid_utf8_df, echo).select("seen").first()[0]
        == "a\ufffdb"
    )
