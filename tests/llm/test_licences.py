import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_documents,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.licence_texts import TEMPLATES
from tillhouse.llm.licences import TemplateIndex, scan_licences
from tillhouse.llm.queries import document_licences


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(TEMPLATES, threshold=0.8, miss=1e-4)


@pytest.mark.parametrize("words_before", range(9))
def test_every_template_matches_itself_at_any_offset(index, words_before):
    texts = [
        f"{make_random_text(n, words_before)} {template} {make_random_text(-n, n % 7)}"
        for n, (_, template) in enumerate(TEMPLATES)
    ]
    for (licence, template), text, matches in zip(
        TEMPLATES, texts, index.matches(pa.array(texts)), strict=True
    ):
        actual = [
            (match.licence, text[match.start : match.end], match.containment)
            for match in matches
        ]
        assert actual == [(licence, template, 1)]


def test_matches_regardless_of_case_comment_markers_and_text_length(index):
    text = f"😀 {make_random_text(0, 60_000)}\n * LICENSED UNDER THE APACHE\n * LICENSE (VERSION 2.0)\n"
    text += "all rights reserved. " * 500
    (matches,) = index.matches(pa.array([text]))
    assert Counter(match.licence for match in matches) == {
        "Apache-2.0": 1,
        "Proprietary": 500,
    }


def test_retrieves_every_edited_template_that_meets_threshold():
    template_words = [f"word{i}" for i in range(41)]
    rng, texts, expected = random.Random(0), [], []
    for seed in range(300):
        edited_positions = set(rng.sample(range(41), rng.randrange(8)))
        intact_bigrams = sum(not edited_positions & {i, i + 1} for i in range(40))
        words = (
            "other" if i in edited_positions else word
            for i, word in enumerate(template_words)
        )
        texts.append(
            f"{make_random_text(seed, seed % 11)} {' '.join(words)} {make_random_text(-seed, 5)}"
        )
        expected.append([intact_bigrams / 40] if intact_bigrams >= 32 else [])
    actual = TemplateIndex(
        [("Own", " ".join(template_words))], threshold=0.8, miss=1e-4
    ).matches(pa.array(texts))
    assert [[match.containment for match in matches] for matches in actual] == expected


def test_scattered_or_split_template_does_not_match(index):
    texts = [
        f"under the {make_random_text(0, 9)} the MIT {make_random_text(1, 9)} MIT License",
        "All rights",
        "rights reserved",
    ]
    assert index.matches(pa.array(texts)) == [[], [], []]


def test_scan_returns_one_row_per_edge_case_row(spark):
    rows = [
        *make_edge_case_rows(),
        (200, "All rights reserved"),
        (200, "All rights reserved"),
    ]
    actual = Counter(
        (row.doc_id, *row.licences)
        for row in scan_licences(documents(spark, rows)).collect()
    )
    assert actual == Counter(
        [(doc_id,) for doc_id, _ in make_edge_case_rows()] + [(200, "Proprietary")] * 2
    )
    assert scan_licences(documents(spark, [])).collect() == []
    assert scan_licences(documents(spark, [(1, None)]), templates=[]).collect() == [
        (1, [], [])
    ]


def test_rejects_single_word_template():
    with pytest.raises(ValueError, match="two words"):
        TemplateIndex([("MIT", "MIT")], threshold=0.8, miss=1e-4)


def test_corpus_licences_match_substring_search(spark, extracts):
    phrases = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "MIT": "under the MIT License",
        "Proprietary": "All rights reserved",
    }
    docs = read_documents(extracts)
    expected = [
        (
            doc["doc_id"],
            [name for name, phrase in phrases.items() if phrase in doc["text"]],
        )
        for doc in docs
    ]
    assert collect_sorted_rows(
        document_licences(spark, extracts), "doc_id", "licences"
    ) == sorted(expected)
