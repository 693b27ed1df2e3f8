"""Edge-case texts, document DataFrame builders, and reference encoders backed by public tokenizer libraries."""

import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from hypothesis import strategies
from tokenizers import Tokenizer

from tillhouse.llm.vocabulary import SPLIT_PATTERN, resolve_tokenizer_path

# All of these are synthetic test data, including the garbled ones.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "12345 !!! 678",
    "word",
    "Two words",
    "We're sure they'll say it's fine,  aren't we?\n\nYes.  ",
    "no  break  spaces　 and\u0085 \x1c controls\x00 too",
    "ΟΔΟΣ İstanbul straße café ́x ﬁn",
    "日本語のテキスト 한국어 😀👍🏽 عربي",
    "before <|endoftext|>after.<|endoftext|><|endoftext|> <|startoftext|> <|endoftext",
    "a" * 5_000,
    " " * 3_000 + "x",
    "The same sentence again and again. " * 2_000,
]

_FRAGMENTS = [
    *"aaerstlv'',.  \n\n\t1<É́  語😀",
    "the",
    "ing",
    "'re",
    "'ll",
    "<|endoftext|>",
]
edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(_FRAGMENTS), max_size=30
).map("".join)

# Column names the operators also use, included to test for name collisions.
_CONFLICTING_COLUMNS = "score ids start length piece label lot fingerprint component_id count offset row sequence_id".split()


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows, adding the conflicting columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    extra_columns = (f"'extra' AS {name}" for name in _CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(table)
        .selectExpr("*", *extra_columns)
        .coalesce(num_partitions)
    )


def make_edge_case_rows():
    """Return the edge-case texts with unordered ids, plus a duplicate row, an id with two texts and a null id."""
    rows = [(7 * i % 17 - 3, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *[(100, "A repeated row.")] * 2,
        (101, "One text"),
        (101, "Other"),
        (None, "No id"),
    ]


def read_documents(corpus_dir):
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


def make_random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate reproducible synthetic text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_with_tokenizers(name, texts):
    encodings = library_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def ids_crc32(ids):
    return zlib.crc32(ids_to_bytes(ids))


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: node for node in nodes}
    edges = list(edges)
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    return components
