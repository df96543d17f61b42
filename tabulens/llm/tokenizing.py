"""Batch encoding of texts into token ids using a serialized `tokenizers` tokenizer."""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tabulens.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

_WORDS_PER_CALL = 2_048
_PLAIN_WORDS_PER_CALL = 64

# Bytes that cannot start a Unicode whitespace character or a special token such as <|endoftext|>.
_IS_WORD_START = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0x3C, 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_ASCII_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
# Words that the byte-level pre-tokenizer never splits, regardless of its Unicode version.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ȗΑ-ΡΣ-ώЀ-ҁ]+$"
# The NUL byte used as a word separator, and its token in a byte-level vocabulary.
_GAP, _GAP_TOKEN = "\0", "Ā"


@dataclass(frozen=True)
class Encoder:
    """Wraps a tokenizer loaded from its JSON `definition`. Never inserts special tokens."""

    definition: str

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def token_bytes(self) -> np.ndarray | None:
        """Byte length of each token by id, or None if tokens may span word boundaries."""
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        respects_word_boundaries = (
            config["normalizer"] is None
            and config["model"]["type"] == "BPE"
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(token["content"][0] == "<" for token in added_tokens)
            and not any(set(token["content"]) & set(" \n.,") for token in added_tokens)
            and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        )
        if not respects_word_boundaries:
            return None
        vocabulary = config["model"]["vocab"]
        lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        lengths[[t["id"] for t in added_tokens]] = [
            len(t["content"].encode()) for t in added_tokens
        ]
        return lengths

    @cached_property
    def _merger(self) -> Tokenizer | None:
        """The BPE tokenizer without regex splitting, or None if `_GAP` is not a safe separator."""
        model = self.tokenizer.model
        has_affixes = model.continuing_subword_prefix or model.end_of_word_suffix
        separator_tokens = [
            token for token in self.tokenizer.get_vocab(False) if _GAP_TOKEN in token
        ]
        if has_affixes or model.ignore_merges or separator_tokens != [_GAP_TOKEN]:
            return None
        bpe_tokenizer = Tokenizer(model)
        bpe_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return bpe_tokenizer

    def encode(self, texts: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text.

        For a byte-level BPE, each distinct word in the batch is encoded once, which gives the
        same ids several times faster. Other tokenizers encode each text in full.
        """
        if self.token_bytes is None:
            text_ids = [_ids(self.tokenizer, [text.as_py()], dtype) for text in texts]
            return np.concatenate(text_ids), lengths_to_offsets(
                np.array(list(map(len, text_ids)))
            )

        words, text_offsets = _pretokenize(texts)
        words = words.dictionary_encode()
        pa.default_memory_pool().release_unused()
        ids, word_offsets = get_bytes_and_offsets(
            self._word_ids(words.dictionary, dtype).take(words.indices)
        )
        return ids.view(dtype), word_offsets[text_offsets] // np.int64(dtype.itemsize)

    def _word_ids(self, words: pa.Array, dtype: np.dtype) -> pa.Array:
        """Return each word's token ids as bytes.

        Regex splitting is skipped where possible: it costs more than the BPE merges, and few
        words need it.
        """
        if self._merger is None:
            return self._split_word_ids(words, dtype)
        is_plain = pc.match_substring_regex(
            words.cast(pa.string()), _PLAIN_WORD_PATTERN
        )
        split_ids = self._split_word_ids(words.filter(pc.invert(is_plain)), dtype)
        plain_ids = self._plain_word_ids(words.filter(is_plain), dtype)
        indices = pc.rank(is_plain, tiebreaker="first").to_numpy() - 1
        return pa.concat_arrays([split_ids, plain_ids]).take(indices)

    def _plain_word_ids(self, words: pa.Array, dtype: np.dtype) -> pa.Array:
        content, offsets = get_bytes_and_offsets(words)
        content = np.insert(content, offsets[1:], ord(_GAP))
        starts = (offsets[:-1] + np.arange(len(words)))[::_PLAIN_WORDS_PER_CALL]
        chunks = to_binary_array(content, np.append(starts, len(content))).cast(
            pa.string()
        )
        ids = _ids(self._merger, chunks.to_pylist(), dtype)
        is_separator = ids == self._merger.token_to_id(_GAP_TOKEN)
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return to_binary_array(ids[~is_separator], np.append(0, ends))

    def _split_word_ids(self, words: pa.Array, dtype: np.dtype) -> pa.Array:
        """Encode words in chunks. A word without a leading space starts a new chunk."""
        content, offsets = get_bytes_and_offsets(words)
        starts = offsets[:-1]
        continues_chunk = (content[starts] == ord(" ")) & (np.diff(offsets) > 1)
        continues_chunk &= _IS_WORD_START[content.take(starts + 1, mode="clip")]
        continues_chunk[::_WORDS_PER_CALL] = False
        chunks = to_binary_array(
            content, np.append(starts[~continues_chunk], len(content))
        ).cast(pa.string())
        ids = _ids(self.tokenizer, chunks.to_pylist(), dtype)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )


def _ids(tokenizer: Tokenizer, texts: list[str], dtype: np.dtype) -> np.ndarray:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), dtype
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no token can span, returning the words and per-text offsets.

    Splits occur before a space that precedes a word, on both sides of a newline that precedes a
    word, and between a letter and a following period or comma.
    """
    content, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    np.equal(content[:-1], ord(" "), out=is_boundary[:-2])
    is_boundary[:-2] &= _IS_WORD_START[content[1:]]
    newlines = np.flatnonzero(content[:-1] == ord("\n"))
    newlines = newlines[
        _IS_WORD_START[content[newlines + 1]] & ~np.isin(newlines + 1, text_offsets)
    ]
    is_boundary[newlines] = is_boundary[newlines + 1] = True
    before_punctuation = np.flatnonzero(
        (content[1:] == ord(".")) | (content[1:] == ord(","))
    )
    is_boundary[
        before_punctuation[_IS_ASCII_LETTER[content[before_punctuation]]] + 1
    ] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(content, boundaries), np.searchsorted(
        boundaries, text_offsets
    )
