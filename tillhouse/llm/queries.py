"""Queries that run each operator with production parameters over the full tables of a corpus directory.

``source`` contains ``documents.parquet`` (doc_id, text, lang), ``labels.parquet`` (doc_id, toxic) and
``embeddings.parquet`` (vec_id, embedding). ``tokenizers`` is the vocabulary directory and defaults to
TOKENIZER_DIR. Large outputs such as token ids are reported as checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.language import LanguageModel
from tillhouse.llm.licences import scan_licences
from tillhouse.llm.merge_replay import BytePairCodec, read_ranks
from tillhouse.llm.packing import chunk_documents, pack_pieces
from tillhouse.llm.prefix_counts import prefix_token_counts, tokens_in_prefix
from tillhouse.llm.simhash import simhash_groups
from tillhouse.llm.tables import read_table, spread
from tillhouse.llm.token_store import TokenStore
from tillhouse.llm.top_k import quantise, top_k_neighbours
from tillhouse.llm.toxicity import ToxicityModel
from tillhouse.llm.training import in_fold, join_labels
from tillhouse.llm.vocabulary import DocumentEncoder, resolve_tokenizer_path
from tillhouse.storage.scratch import resolve_target

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 512

# Brute-force DuckDB equivalent of ``nearest_embeddings``.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def stored_token_ids(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to a token store at ``target``, then read them back and return a summary of each."""
    store = TokenStore(spark, resolve_target(spark, target).uri)
    encoder = DocumentEncoder(
        spark, resolve_tokenizer_path("word_bpe_49k.json", tokenizers), end_id=1
    )
    store.write(read_table(spark, source, "documents"), encoder)
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(4, 2)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(spread(docs))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def byte_pair_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode every document with a multilingual byte-level BPE, then decode the token ids."""
    codec = BytePairCodec(
        spark,
        read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizers)),
    )
    return codec.encode(_documents(spark, source)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles differ in at most three bits."""
    groups = simhash_groups(_documents(spark, source), shingle_words=3, max_distance=3)
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each embedding whose id is divisible by 100."""
    vectors = quantise(read_table(spark, source, "embeddings"), scale=1024)
    return top_k_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each chunk."""
    return pack_pieces(
        build_training_pieces(_documents(spark, source), tokenizers).drop("ids"),
        SEQUENCE_TOKENS,
    )


def build_training_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Encode and chunk documents with the training vocabulary, including each chunk's ``ids`` and their checksum."""
    encoder = DocumentEncoder(
        docs.sparkSession,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizers),
        end_id=0,
    )
    return chunk_documents(docs, encoder, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(5, 0)
    model = ToxicityModel.fit(
        join_labels(
            docs, read_table(spark, source, "labels").filter(~held_out), "toxic"
        )
    )
    return model.predict(spread(docs)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those with more than 512 tokens."""
    counts = prefix_token_counts(
        _documents(spark, source),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizers),
    )
    totals = counts.select(
        "doc_id", "n_bytes", tokens_in_prefix().cast("bigint").alias("n_tokens")
    )
    return totals.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_licences(spark: SparkSession, source: str) -> DataFrame:
    """List the licences whose text appears in each document, with the match positions."""
    return scan_licences(_documents(spark, source))


def _documents(spark: SparkSession, source: str) -> DataFrame:
    return spread(read_table(spark, source, "documents"))
