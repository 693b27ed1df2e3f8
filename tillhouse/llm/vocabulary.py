"""Tokenizer loading and batch encoding with word-level deduplication and caching."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.ragged import concatenate_rows, from_binary, to_binary

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Pre-tokenization pattern for tokenizers that drop whitespace and use end-of-word markers instead.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Token IDs are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

# Normalisers and pre-tokenizers whose output for a word does not depend on its position in the text.
_WORDWISE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
)
_STRINGS_PER_CALL = 128
_FAST_PATH_CODE_POINT_END = 0x530
_MEMORY_BYTES = 32 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable words, returning the words and their per-text bounds.

    Splits occur before a space or line feed that follows a visible character, and before a comma or full stop that
    follows a-z. No match of the patterns above crosses such a boundary or depends on text beyond it.
    """
    data, bounds = from_binary(texts)
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (
        before > ord(" ")
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[1:-1] |= (
        ((after == ord(",")) | (after == ord(".")))
        & (before >= ord("a"))
        & (before <= ord("z"))
    )
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return to_binary(data, word_bounds), np.searchsorted(word_bounds, bounds)


def split_pieces(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize words with ``SPLIT_PATTERN``, returning the matches and their per-word bounds."""
    find_all = regex.compile(SPLIT_PATTERN).findall
    pieces, bounds = [], [0]
    for word in words.to_numpy(zero_copy_only=False):
        pieces += find_all(word)
        bounds.append(len(pieces))
    return pa.array(pieces, pa.large_string()), np.array(bounds)


def map_distinct(
    parts: pa.Array, bounds: np.ndarray, compute: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Map each distinct part to bytes once with ``compute``, then concatenate results between consecutive bounds."""
    encoded = parts.dictionary_encode()
    results = (
        compute(encoded.dictionary.cast(pa.large_string()))
        if len(encoded)
        else encoded.dictionary
    )
    return concatenate_rows(results.take(encoded.indices), bounds)


def memoise_by_word(
    compute: Callable[[pa.Array], pa.Array], memory: dict
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``compute`` to cache per-word results in ``memory``. The words in each call must be distinct.

    A full cache evicts the most recently added words, which tend to be the rarest. Python workers retain broadcast
    values between tasks, so a cache held in a broadcast variable is shared by all tasks on a worker.
    """

    def compute_cached(words: pa.Array) -> pa.Array:
        cache = memory.get("known")
        if cache is None:
            cache = pa.record_batch(
                {"word": words[:0], "result": pa.array([], pa.large_binary())}
            )
        while cache.num_rows and cache.nbytes > _MEMORY_BYTES:
            cache = cache.slice(0, cache.num_rows * 3 // 4)
        word_idx = pc.index_in(cache["word"], words)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx.drop_null().to_numpy()] = np.flatnonzero(word_idx.is_valid())
        if len(miss_idx := np.flatnonzero(cache_idx < 0)):
            cache_idx[miss_idx], uncached = cache.num_rows + np.arange(
                len(miss_idx)
            ), words.take(miss_idx)
            cache = pa.concat_batches(
                [
                    cache,
                    pa.record_batch({"word": uncached, "result": compute(uncached)}),
                ]
            )
        memory["known"] = cache
        return cache["result"].take(cache_idx)

    return compute_cached


class DocumentEncoder:
    """Encodes documents with a ``tokenizers`` file, appending ``end_id`` but no other special tokens.

    The tokenizer is loaded on the driver and broadcast. Workers tokenize only uncached words, unless the tokenizer has
    steps for which word-level encoding could change the IDs. In that case they tokenize the full texts.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._is_wordwise = is_wordwise(json.loads(tokenizer_json))
        if self._is_wordwise:
            self._plain_word, self._spelling = _build_letter_fast_path(tokenizer)
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._memory = spark.sparkContext.broadcast({})
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and their per-text bounds."""
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._is_wordwise:
            encoded = map_distinct(
                *split_words(texts),
                memoise_by_word(self._encode_words, self._memory.value),
            )
        else:
            encoded = self._encode(texts)
        ids, bounds = from_binary(encoded, ID_TYPE)
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. Letter-only words map to a single known pre-token, so they go directly to the model."""
        is_fast_path = pc.match_substring_regex(words, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        tokenize = self._tokenizer.value.model.tokenize
        char_map = self._spelling
        ids, bounds = array("I"), array("q", [0])
        for word in words.filter(is_fast_path).to_numpy(zero_copy_only=False):
            ids.fromlist([token.id for token in tokenize(word.translate(char_map))])
            bounds.append(len(ids))
        encoded = [
            self._encode(words.filter(~is_fast_path)),
            to_binary(np.asarray(ids, ID_TYPE), np.asarray(bounds)),
        ]
        return pa.concat_arrays(encoded).take(
            is_fast_path.argsort(stable=True).argsort()
        )

    def _encode(self, strings: pa.Array) -> pa.Array:
        ids, bounds = array("I"), array("q", [0])
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = (
                strings.slice(start, _STRINGS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._tokenizer.value.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                bounds.append(len(ids))
        return to_binary(np.asarray(ids, ID_TYPE), np.asarray(bounds))


def _build_letter_fast_path(tokenizer: Tokenizer) -> tuple[str, dict[int, str]]:
    """Probe how a wordwise tokenizer preprocesses a leading space and each Latin, Greek and Cyrillic letter.

    Return a regex matching words of those letters that form a single pre-token, and a character translation table.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    probes = {
        letter: pre_tokenize(f"a{letter}a")
        for letter in map(chr, range(_FAST_PATH_CODE_POINT_END))
        if letter.isalpha()
    }
    char_map = {
        letter: pieces[0][1:-1] for letter, pieces in probes.items() if len(pieces) == 1
    }
    for added_token in tokenizer.get_added_tokens_decoder().values():
        if set(added_token.content) <= char_map.keys():
            del char_map[added_token.content[0]]
    return f"^ ?[{''.join(char_map)}]+$", str.maketrans(
        char_map | {" ": pre_tokenize(" a")[0][:-1]}
    )


def is_wordwise(description: dict) -> bool:
    """Check whether encoding each word from ``split_words`` separately is known to match encoding the full text."""
    steps = []
    for name in ("normalizer", "pre_tokenizer"):
        if step := description[name]:
            steps += step.get("normalizers") or step.get("pretokenizers") or [step]
    added_tokens = description["added_tokens"]
    added_words, _ = split_words(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        all(
            any(supported.items() <= step.items() for supported in _WORDWISE_STEPS)
            for step in steps
        )
        and any(step["type"] == "Split" or step.get("use_regex") for step in steps)
        and len(added_words) == len(added_tokens)
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and not any(
            token["content"] != token["content"].strip(" \n,.")
            for token in added_tokens
        )
    )
