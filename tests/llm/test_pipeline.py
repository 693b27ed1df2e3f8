from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import documents, make_edge_case_rows, make_random_text

# Alphabets of two synthetic languages.
ALPHABETS = {"aa": "aeioklmnp", "bb": "aeurstvzk"}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write a synthetic corpus: ids 0-99 are clean, 100-139 toxic, 200-219 duplicates, and 300-302 have no letters."""
    languages = list(ALPHABETS) * 70
    rows = [
        (
            n,
            make_random_text(n, 300, ALPHABETS[lang]) + " idiot fool" * (n >= 100),
            lang,
        )
        for n, lang in enumerate(languages)
    ]
    rows += [(200 + n, f"{text.upper()}\n", None) for n, text, _ in rows[:20]]
    rows += [(300, None, "aa"), (301, "", "aa"), (302, "12 34 56", "bb")]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table(list(zip(*rows, strict=True)), ["doc_id", "text", "lang"]),
        corpus_dir / "documents.parquet",
    )
    labelled_ids = range(50, 130)
    labels = pa.table(
        {"doc_id": labelled_ids, "toxic": [int(n >= 100) for n in labelled_ids]}
    )
    pq.write_table(labels, corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_packs_only_clean_deduplicated_documents(spark, corpus):
    assert {row.doc_id for row in corpus_pipeline.run(spark, corpus).collect()} == set(
        range(100)
    )


@pytest.mark.parametrize("step", [step for _, step in corpus_pipeline.STAGES])
def test_stage_returns_no_rows_for_empty_input(spark, corpus, step):
    assert step(spark, documents(spark, []), corpus).collect() == []


def kept(spark, corpus, step):
    docs = documents(spark, make_edge_case_rows()).selectExpr(
        "map('a', 1) AS `an odd.name`", "*"
    )
    result_df = step(spark, docs, corpus)
    assert result_df.dtypes == docs.dtypes
    return Counter((row.doc_id, row.text) for row in result_df.collect())


def test_language_filter_keeps_texts_with_letters_when_lang_is_all_null(spark, corpus):
    expected = Counter(
        row for row in make_edge_case_rows() if any(map(str.isalpha, row[1] or ""))
    )
    assert kept(spark, corpus, corpus_pipeline.keep_known_languages) == expected


def test_toxicity_filter_keeps_edge_case_rows(spark, corpus):
    assert kept(spark, corpus, corpus_pipeline.drop_toxic) == Counter(
        make_edge_case_rows()
    )


def test_deduplication_keeps_one_row_per_id_and_one_blank_text(spark, corpus):
    blank_rows = sorted(
        row for row in make_edge_case_rows() if not (row[1] or "").split()
    )
    expected = set(make_edge_case_rows()) - {
        *blank_rows[1:],
        (101, "Other"),
        (None, "No id"),
    }
    assert kept(spark, corpus, corpus_pipeline.drop_near_duplicates) == Counter(
        expected
    )


def test_packs_every_edge_case_row(spark, corpus):
    pieces = corpus_pipeline.pack_sequences(
        spark, documents(spark, make_edge_case_rows()), corpus
    ).collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
