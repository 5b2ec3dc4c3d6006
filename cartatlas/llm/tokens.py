"""Byte-level BPE tokenization and chunking of documents."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from cartatlas.llm import arrays
from cartatlas.llm.texts import Columns, Texts, map_texts
from cartatlas.llm.words import between

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_BATCH_BYTES = 16 << 20
_ENCODED_BYTES = 1 << 13


def default_tokenizer_file() -> str:
    """Return the path of the default tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that follow a known non-whitespace character. No token crosses these offsets."""
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    return spaces[
        between(data[spaces - 1], "!", "~") | between(data[spaces - 2], "\xc3", "\xdf")
    ]


class CachingEncoder:
    """Encodes each distinct word once per batch, producing the same ids as tokenizing the full texts."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if not is_byte_level or pre_tokenizer.add_prefix_space or tokenizer.normalizer:
            raise ValueError(
                "Only byte-level BPE tokenizers that leave the text unchanged are supported."
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # In a byte-level vocabulary, each character of a regular token represents one byte of text.
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self._token_bytes[list(sizes)] = list(sizes.values())

    def _encode_words(self, words: Texts) -> pa.Array:
        """Return each word's token ids. Adjacent words separated by a safe split point are encoded as one string."""
        forced_splits = words.offsets[
            ~np.isin(words.offsets, _find_split_points(words.data), kind="table")
        ]
        batch_ends = words.offsets[
            [batch.stop for batch in arrays.batch_slices(words.lengths, _ENCODED_BYTES)]
        ]
        boundaries = arrays.distinct(np.concatenate([forced_splits, batch_ends]))
        strings = (
            Texts(boundaries[1:], boundaries, words.data)
            .to_arrow()
            .view(pa.large_string())
        )
        ids = []
        for string in strings:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [string.as_py()], add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
        ids = arrays.concat_or_empty(ids, np.uint32)
        offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), words.offsets
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        boundaries = arrays.distinct(
            np.concatenate([_find_split_points(texts.data), texts.offsets])
        )
        words = (
            Texts(boundaries[1:], boundaries, texts.data).to_arrow().dictionary_encode()
        )
        unique_words = Texts.from_arrow(
            np.arange(len(words.dictionary)), words.dictionary
        )
        encoded = self._encode_words(unique_words).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )


def tokenize_and_chunk(
    documents: DataFrame,
    max_length: int = 1024,
    tokenizer_file: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into chunks of `max_length` plus any remainder.

    Returns one row per chunk: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids`
    (packed little-endian uint32). The tokenizer file is read on the driver and need not exist on the executors.

    Null or empty text yields only the EOS token, and long texts are never truncated. Rows with the same id are chunked
    independently. Other columns and rows with a null id are ignored. Empty input returns an empty DataFrame.
    """
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as file:
        encoder = CachingEncoder(file.read())

    def tokenize_batch(texts: Texts) -> Columns:
        ids, offsets = encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4", copy=False)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // max_length)
        rows = arrays.segment_ids(chunk_counts)
        starts = max_length * arrays.concat_ranges(0, chunk_counts)
        lengths = np.minimum(token_counts[rows] - starts, max_length)
        chunks = Texts(
            texts.ids[rows],
            ID_BYTES * arrays.lengths_to_offsets(lengths),
            ids.view(np.uint8),
        )
        return chunks.ids, starts, lengths, token_counts[rows], chunks.to_arrow()

    return map_texts(documents, tokenize_batch, _PIECES_SCHEMA, _BATCH_BYTES)
