"""Encode full texts as token ids using a ``tokenizers`` definition file."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pricewright.llm.tasks import WorkerCachedValue
from pricewright.operators.common.arrays import pack, unpack
from pricewright.sources import storage

ID_TYPE = np.dtype("<u4")
RUN_BYTES = 2 * 2**20

_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_WORD_CACHE_BYTES = 32 * 2**20
_WORDS_PER_CALL = 256
_SPACE = 0x20
# Whether a leading UTF-8 byte is guaranteed to start a non-whitespace character. The four excluded
# values are the leading bytes of the non-ASCII whitespace characters.
_IS_WORD_START = (np.arange(256) > _SPACE) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, whose tokens never span two words."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "unk_token",
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and all(
            token["content"].isascii()
            and not (" " in token["content"] or token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def _lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class Encoder:
    """Produces the same ids as ``tokenizers``, adding no special tokens except one end id per text.

    Most words in a corpus repeat, so if the tokenizer encodes words independently, their ids are
    cached and only cache misses go to the library. Other tokenizers receive the full texts.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        self._end_id = end_id
        self._by_word = _is_plain_byte_level_bpe(json.loads(definition))
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    @property
    def largest_id(self) -> int:
        """The upper bound on token ids in any encoded text."""
        return max(len(self._token_bytes) - 1, self._end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the text boundary offsets."""
        if self._by_word:
            ids, offsets = self._encode_by_word(texts)
        else:
            text_ids = [self._ids(text) for text in texts.to_pylist()]
            ids = np.concatenate(text_ids)
            offsets = _lengths_to_offsets(list(map(len, text_ids)))
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_bytes, lengths = unpack(texts, np.uint8)
        text_offsets = _lengths_to_offsets(lengths)
        if not len(text_bytes):
            return np.zeros(0, ID_TYPE), text_offsets
        space_indices = np.flatnonzero(text_bytes[:-1] == _SPACE)
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[space_indices[_IS_WORD_START[text_bytes[space_indices + 1]]]] = True
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack(text_bytes, word_offsets).dictionary_encode()
        ids, counts = unpack(
            self._look_up(words.dictionary).take(words.indices), ID_TYPE
        )
        return (
            ids,
            _lengths_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. A full cache evicts all but these words."""
        indices = pc.index_in(self._known["word"], words)
        hits = self._known.filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_entries = pa.table(
            {"word": new_words, "ids": self._encode_words(new_words)}
        )
        retained = (
            hits
            if self._known.get_total_buffer_size() > _WORD_CACHE_BYTES
            else self._known
        )
        self._known = pa.concat_tables([retained, new_entries])
        word_ids = pa.concat_tables([hits, new_entries])["ids"].combine_chunks()
        return word_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each run of space-prefixed words as one text, then split ids by byte offset."""
        word_bytes, lengths = unpack(words, np.uint8)
        offsets = _lengths_to_offsets(lengths)
        first = word_bytes[offsets[:-1]]
        second = word_bytes.take(offsets[:-1] + 1, mode="clip")
        can_append = (first == _SPACE) & (lengths > 1) & _IS_WORD_START[second]
        can_append[::_WORDS_PER_CALL] = False
        chunks = np.split(word_bytes, offsets[:-1][~can_append])
        ids = np.concatenate([self._ids(chunk.tobytes().decode()) for chunk in chunks])
        return pack(
            ids, np.searchsorted(_lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def read_tokenizer_definition(spark: SparkSession, path: str | None = None) -> str:
    """Read the contents of a tokenizer file.

    ``path`` is a local path or a URI; the default is ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/{_DEFAULT_TOKENIZER_FILE}"
    return (
        storage.read_bytes(spark, path) if ":/" in path else Path(path).read_bytes()
    ).decode()


def broadcast_encoder(
    spark: SparkSession, path: str | None, end_id: int
) -> WorkerCachedValue[Encoder]:
    """Broadcast an ``Encoder``, so that executors do not need a copy of the tokenizer file."""
    return WorkerCachedValue(
        spark, Encoder(read_tokenizer_definition(spark, path), end_id)
    )
