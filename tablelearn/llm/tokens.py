"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from tablelearn.llm.batches import (
    from_bytes,
    chunk_by_size,
    offsets,
    ragged_row_indices,
    concat_ranges,
    release_memory,
    releasing_memory,
    split_batches_by_bytes,
    to_bytes,
)
from tablelearn.llm.text import text_or_empty

MAX_SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = "piece int, start long, length long, ids binary"

# Words are deduplicated within chunks of about this size. A task's first words are also cached.
SHARED_BYTES = 16 << 20
WORD_CACHE_SIZE = 1 << 18
WORDS_PER_CALL = 1024

# Leading bytes of characters that cannot be whitespace: ASCII letters and digits, and UTF-8 lead
# bytes other than those of the Unicode spaces.
IS_WORD_BYTE = np.array([bytes([byte]).isalnum() or byte > 0xC2 for byte in range(256)])
IS_WORD_BYTE[[0xE1, 0xE2, 0xE3]] = False


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and return the words and the index of each text's first word.

    Only splits where the byte-level pre-tokenizer also would: before a space or around a newline
    that is followed by a word, and between an ASCII letter or digit and a comma or period.
    """
    text_offsets, data = to_bytes(texts)
    is_word = IS_WORD_BYTE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    # Mask each text's first byte so that patterns do not match across adjacent texts.
    is_word[text_offsets[text_offsets < len(data)]] = False
    ends_line = (data[:-1] == ord("\n")) & is_word[1:]
    is_boundary[:-2] = ends_line | (data[:-1] == ord(" ")) & is_word[1:]
    is_boundary[1:-1] |= ends_line
    is_boundary[1:-1] |= is_word[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_bytes(word_offsets, data), np.searchsorted(word_offsets, text_offsets)


class TextEncoder:
    """Batch encoder that produces the same token ids as running the tokenizer on whole texts.

    Byte-level BPE never merges across words, so each distinct word is encoded only once, which is
    several times faster. The first `cache_size` words, which include the frequent ones, are cached
    across calls. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, cache_size: int = WORD_CACHE_SIZE):
        self.tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.by_word = (
            isinstance(tokenizer.model, models.BPE)
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(map(self._is_marker, added_tokens))
            and len(added_tokens) > 0
        )
        self.marker = next((token.content for token in added_tokens), None)
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(1 + max(vocabulary.values()), np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.remembered = cache_size
        self.known_words, self.known_ids = pa.array([], pa.string()), self._encode_each(
            []
        )

    @staticmethod
    def _is_marker(token: AddedToken) -> bool:
        """Check for a context-independent `<|name|>` token, which pre-tokenization never splits."""
        uses_context = token.lstrip or token.rstrip or token.single_word
        return (
            bool(re.fullmatch(r"<\|\w+\|>", token.content, re.ASCII))
            and not uses_context
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_each(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text) for text in texts]
        return np.fromiter(chain(*encoded), TOKEN_ID_DTYPE), np.array(
            [len(ids) for ids in encoded], int
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode_each`, but in one tokenizer call, mapping ids to words by byte offset.

        A leading space separates a word from the previous one; other words get a marker token.
        """
        word_offsets, data = to_bytes(words)
        first_byte = data[word_offsets[:-1]]
        second_byte = data.take(word_offsets[:-1] + 1, mode="clip")
        needs_marker = (
            (np.diff(word_offsets) < 2)
            | (first_byte != ord(" "))
            | ~IS_WORD_BYTE[second_byte]
        )
        joined = pc.binary_join_element_wise(
            pc.if_else(needs_marker, self.marker, ""), words, ""
        )
        word_offsets, data = to_bytes(joined)
        ids = np.array(self._ids(data.tobytes().decode()), TOKEN_ID_DTYPE)
        token_offsets = offsets(self.token_bytes[ids])
        if token_offsets[-1] != word_offsets[-1]:
            return self._encode_each(words.to_pylist())
        word_starts = np.searchsorted(token_offsets, word_offsets)
        return (
            np.delete(ids, word_starts[:-1][needs_marker]),
            np.diff(word_starts) - needs_marker,
        )

    def _encode_vocabulary(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct words and update the cache. The cached words must come first."""
        starts = range(len(self.known_words), len(words), WORDS_PER_CALL)
        new_encodings = (
            self._encode_words(words.slice(start, WORDS_PER_CALL)) for start in starts
        )
        ids, lengths = map(np.concatenate, zip(self.known_ids, *new_encodings))
        cached_lengths = lengths[: self.remembered]
        self.known_words, self.known_ids = words[: len(cached_lengths)], (
            ids[: cached_lengths.sum()],
            cached_lengths,
        )
        return ids, lengths

    def encode(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a ragged array for each text column: the flat token ids and the count per text."""
        if not self.by_word:
            yield from (self._encode_each(texts.to_pylist()) for texts in columns)
            return
        words, text_starts = zip(*map(_pre_tokenize, columns))
        column_ends = np.cumsum([len(column_words) for column_words in words])
        dict_array = (
            pa.chunked_array([self.known_words, *words])
            .dictionary_encode()
            .combine_chunks()
        )
        del words
        release_memory()
        all_codes = dict_array.indices.to_numpy()[len(self.known_words) :]
        word_ids, word_lengths = self._encode_vocabulary(dict_array.dictionary)
        word_starts = offsets(word_lengths)
        for codes, starts in zip(np.split(all_codes, column_ends), text_starts):
            lengths = word_lengths[codes]
            yield word_ids[concat_ranges(word_starts[codes], lengths)], np.diff(
                offsets(lengths)[starts]
            )


def _split_into_pieces(
    ids: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, dict]:
    """Split token ids into pieces, and return each piece's document index and output columns."""
    n_full, remainder = np.divmod(lengths - 1, max_tokens)
    doc_idx = ragged_row_indices(n_full + 1)
    piece_idx = concat_ranges(0, n_full + 1)
    first_length = remainder[doc_idx] + 1
    length = np.where(piece_idx == 0, first_length, max_tokens)
    return doc_idx, {
        "piece": piece_idx.astype(np.int32),
        "start": first_length + piece_idx * max_tokens - length,
        "length": length,
        "ids": from_bytes(offsets(length) * TOKEN_ID_DTYPE.itemsize, ids, pa.binary()),
    }


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `max_tokens`.

    Returns one row per piece: the document id; `piece`, a zero-based index; `start`, the token
    offset within the document; `length`; and `ids`, packed as little-endian uint32 values.
    Only a document's first piece can be shorter than `max_tokens`. No shuffle is required.

    The tokenizer file only needs to exist where the application runs, not on the executors. It
    defaults to `DEFAULT_TOKENIZER` in the directory set by the `TOKENIZER_DIR` environment variable.

    A null or empty text produces one piece containing only `end_id`. Null and duplicate document
    ids are passed through, other columns are dropped, and empty input gives empty output.
    """
    tokenizer_file = tokenizer_file or Path(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    texts_df = docs.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )

    @releasing_memory
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        slices = split_batches_by_bytes(batches, max_bytes=1 << 20)
        for chunk in chunk_by_size(slices, lambda batch: batch.nbytes, SHARED_BYTES):
            encoder = encoder or TextEncoder(tokenizer_json)
            for batch, (ids, lengths) in zip(
                chunk, encoder.encode([b["text"] for b in chunk])
            ):
                ids_with_eos = np.insert(ids, np.cumsum(lengths), end_id)
                doc_idx, columns = _split_into_pieces(
                    ids_with_eos, lengths + 1, max_tokens
                )
                yield pa.record_batch({"id": batch["id"].take(doc_idx), **columns})

    schema = StructType([texts_df.schema["id"], *StructType.fromDDL(PIECE_SCHEMA)])
    return texts_df.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "id", id_col
    )
