"""All program and author names in this module are fictional."""

import pyarrow as pa
import pytest

from linkrank.llm import queries
from linkrank.llm.license_templates import NOTICE_TEMPLATES, SPDX_TEMPLATES
from linkrank.llm.licenses import build_license_index, scan_licenses
from tests.llm.support import (
    assert_matches_sql,
    column,
    connect_corpus_database,
    document_table,
    generate_prose,
    with_conflicting_columns,
)

MIT_GRANT = NOTICE_TEMPLATES[0].text


@pytest.fixture(scope="module")
def index(spark):
    return build_license_index(
        document_table(spark, [generate_prose(seed) for seed in range(50)])
    )


def best_share_by_label(index, *texts):
    """Return the highest match share for each label, ignoring license name matches."""
    matches = [
        match
        for text_matches in index.scan(pa.array(texts))["matches"]
        for match in text_matches
    ]
    return {
        m.label: m.share
        for m in sorted(matches, key=lambda m: m.share)
        if not m.is_name
    }


def test_each_notice_matches_only_its_own_label(index):
    for template in NOTICE_TEMPLATES + SPDX_TEMPLATES:
        comment_body = "\n * ".join(template.text.upper().split())
        shares = best_share_by_label(
            index, f"{generate_prose(1)}\n/* {comment_body} */\n{generate_prose(2)}"
        )
        assert shares == {template.label: pytest.approx(1)}


def test_spdx_tag_requires_exact_version(index):
    assert best_share_by_label(
        index, "// SPDX-License-Identifier: GPL-2.0-or-later"
    ).keys() == {"gpl-2.0"}
    assert not best_share_by_label(
        index, "// SPDX-License-Identifier: GPL-1.0", "the GPL-2.0 identifier"
    )


def test_reworded_notice_scores_lower(index):
    reworded = MIT_GRANT.replace("this software", "the Frobnicator tool kit").replace(
        "merge, ", ""
    )
    assert 0.8 < best_share_by_label(index, reworded)["mit"] < 1


def test_key_phrases_are_required(index):
    assert not best_share_by_label(
        index, MIT_GRANT.replace("free of charge", "for a charge")
    )


def test_match_requires_word_proximity_within_one_document(index):
    assert not best_share_by_label(
        index, f" {generate_prose(0, 12)} ".join(MIT_GRANT.split(","))
    )
    assert not best_share_by_label(index, "All rights", "reserved")


def test_scan_handles_edge_case_rows(spark):
    long_text = generate_prose(0, 400_000) + " MIT license"
    texts = [
        None,
        "",
        long_text,
        "Apache-License apache license",
        "mit licenses",
        "mit licenses",
    ]
    df = with_conflicting_columns(
        document_table(spark, texts), "matches", "n_words", "word"
    )
    matches_per_doc = column(scan_licenses(df, build_license_index(df)), "matches")
    positions = [
        [(match.label, match.first_word) for match in matches]
        for matches in matches_per_doc
    ]
    assert positions == [
        [],
        [],
        [("mit", 400_000)],
        [("apache", 0), ("apache", 2)],
        [],
        [],
    ]
    empty_df = document_table(spark, [])
    assert scan_licenses(empty_df, build_license_index(empty_df)).collect() == []


def test_license_findings_query_matches_sql(spark, medium_data):
    result_df = queries.license_findings(spark, medium_data)
    assert_matches_sql(
        result_df, connect_corpus_database(medium_data), queries.LICENSE_NAMES_SQL
    )
    labels = {(row.base_labels, row.labels, row.score) for row in result_df.collect()}
    assert {("", "", 0), ("gpl", "gpl,gpl-3.0", 1), ("", "cc-by-nc-4.0", 1)} <= labels
