"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. ``sf_dir`` is the corpus directory containing
``documents.parquet`` and ``labels.parquet``. The filter stages preserve the input schema and leave retained rows
unmodified. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.language import LanguageModel
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.queries import SEQUENCE_TOKENS, build_training_pieces
from tillhouse.llm.simhash import simhash_groups
from tillhouse.llm.tables import materialise_ids, deduplicate_by_id, read_table, spread
from tillhouse.llm.toxicity import ToxicityModel
from tillhouse.llm.training import join_labels
from tillhouse.storage.scratch import ScratchFolder, stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents it cannot confidently assign to a known language.

    Null texts and texts with no letters are dropped. A null ``lang`` does not exclude a row, even if it is null in
    every row.
    """
    return LanguageModel.fit(docs).keep_recognised(spread(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus's labelled documents and drop toxic rows. Null texts are kept."""
    training_df = join_labels(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "labels"),
        "toxic",
    )
    return ToxicityModel.fit(training_df).keep_harmless(spread(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` of each SimHash group; texts without words form one group.

    Rows with a null id are dropped. Rows that share an id are deduplicated to the one whose text sorts first.
    """
    deduplicated_df = deduplicate_by_id(docs)
    groups_df = simhash_groups(deduplicated_df, shingle_words=3, max_distance=3)
    duplicate_ids_df = materialise_ids(
        groups_df.filter("doc_id <> component_id").select("doc_id")
    )
    return deduplicated_df.join(
        duplicate_ids_df,
        deduplicated_df["doc_id"] == duplicate_ids_df["doc_id"],
        "left_anti",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the token ids into 2048-token sequences. Null text is treated as empty."""
    return pack_pieces(build_training_pieces(spread(docs)), SEQUENCE_TOKENS).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Each result is written as Parquet to the checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_steps, pack_step = (step for _, step in STAGES)
    with ScratchFolder(spark) as scratch:
        for step in filter_steps:
            docs = scratch.stage(step(spark, docs, sf_dir))
        return stage(pack_step(spark, docs, sf_dir))
