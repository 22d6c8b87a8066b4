"""Encode texts with a ``tokenizers`` vocabulary file, caching the token ids of frequent words."""

import codecs
import json
import os
import string
from functools import lru_cache
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models

from tastemesh.llm.batches import buffers_to_binary, binary_to_buffers

ID_TYPE = np.dtype("<u4")

# Bytes of text encoded per batch, and the word cache capacity per Python worker (about 50 bytes per entry).
SLICE_BYTES = 8 << 20
REMEMBERED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 32


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# Bytes that cannot start a whitespace character. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_IS_NON_SPACE_BYTE = ~_build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_PLAIN_WORD_PATTERN = r"\A ?(?:\pL+|[0-9]+)\z"

# Lookup table of byte pairs that end in an ASCII letter or digit, or that encode a two-byte letter.
_IS_WORD_BOUNDARY = np.tile(
    _build_byte_mask((string.ascii_letters + string.digits).encode()), (256, 1)
)
_IS_WORD_BOUNDARY[
    *zip(
        *(
            letter.encode()
            for letter in map(chr, range(0x80, 0x800))
            if letter.isalpha()
        )
    )
] = True

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points from U+0100 onwards.
_IS_PRINTABLE_BYTE = _build_byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
)
_BYTE_LEVEL_ALPHABET = "".join(
    map(
        chr,
        np.where(
            _IS_PRINTABLE_BYTE, np.arange(256), 0xFF + np.cumsum(~_IS_PRINTABLE_BYTE)
        ),
    )
)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from ``folder`` (default ``$TOKENIZER_DIR``). Executors do not need access to the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class BatchEncoder:
    """Batched encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE splits a text into words and encodes each independently. For these tokenizers,
    texts are pre-split at guaranteed word boundaries and only cache misses are passed to the library.
    Any other tokenizer receives whole texts.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        description = json.loads(vocabulary)
        self._merger = (
            _build_uncached_model(description["model"])
            if _is_plain_byte_level_bpe(description)
            else None
        )
        added_token_chars = "".join(
            token["content"] for token in description.get("added_tokens", [])
        )
        self._marks = _build_byte_mask(
            string.punctuation.encode().translate(None, added_token_chars.encode())
        )
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of n binary texts, each followed by ``end_id``, and their n + 1 offsets."""
        data, offsets = binary_to_buffers(texts)
        split_points = (
            _find_word_boundaries(data, offsets, self._marks)
            if self._merger
            else np.unique(offsets)
        )
        words = buffers_to_binary(data, split_points).dictionary_encode()
        id_bytes, word_offsets = binary_to_buffers(
            self._encode_words(words.dictionary).take(words.indices)
        )
        id_offsets = (
            word_offsets[np.searchsorted(split_points, offsets)] // ID_TYPE.itemsize
        )
        return np.insert(
            id_bytes.view(ID_TYPE), id_offsets[1:], end_id
        ), id_offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed as bytes."""
        # Build the hash table from the batch's words, the smaller side, and probe it with the cached words.
        positions = pc.index_in(self._known_words, words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        is_plain = pc.match_substring_regex(
            words.take(misses).view(pa.large_string()), _PLAIN_WORD_PATTERN
        ).to_numpy(False)
        plain_misses, other_misses = (
            (misses[is_plain], misses[~is_plain])
            if self._merger
            else (misses[:0], misses)
        )
        parts = [
            self._known_ids.filter(positions.is_valid()),
            self._merge_plain(words.take(plain_misses).to_numpy(False).tolist()),
            pa.array(
                map(self._encode_any, words.take(other_misses).to_pylist()),
                pa.large_binary(),
            ),
        ]
        encoded = pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([hits, plain_misses, other_misses]))
        )
        self._remember(words.take(misses), encoded.take(misses))
        return encoded

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        # Frequent words are cached early, so evict the newest entries when the cache is full.
        n_retained = (
            REMEMBERED_WORDS
            if len(self._known_words) < REMEMBERED_WORDS
            else REMEMBERED_WORDS * 3 // 4
        )
        is_cacheable = pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_LENGTH)
        self._known_words = pa.concat_arrays(
            [self._known_words[:n_retained], words.filter(is_cacheable)]
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids[:n_retained], ids.filter(is_cacheable)]
        )

    def _encode_any(self, word: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            word.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _merge_plain(self, words: list[bytes]) -> pa.Array:
        """Encode words that need no further splitting. The BPE model alone is three times as fast as the full tokenizer."""
        byte_level_text, _ = codecs.charmap_decode(
            b"\n".join(words), "strict", _BYTE_LEVEL_ALPHABET
        )
        ids = []
        offsets = [0]
        get_token_id = attrgetter("id")
        for word in byte_level_text.split(_BYTE_LEVEL_ALPHABET[ord("\n")])[
            : len(words)
        ]:
            ids += map(get_token_id, self._merger.tokenize(word))
            offsets.append(len(ids))
        return buffers_to_binary(np.array(ids, ID_TYPE), np.array(offsets))


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> BatchEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return BatchEncoder(vocabulary)


def _is_plain_byte_level_bpe(description: dict) -> bool:
    pre_tokenizer = description.get("pre_tokenizer") or {}
    added_tokens_are_plain = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].isalnum()
        or set(token["content"]) & set(" \n")
        for token in description.get("added_tokens", [])
    )
    return (
        description["model"].get("type") == "BPE"
        and description.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and added_tokens_are_plain
    )


def _build_uncached_model(model_config: dict) -> models.BPE:
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model_config["merges"]
    ]
    options = {
        name: value
        for name, value in model_config.items()
        if value and name not in ("type", "vocab", "merges")
    }
    return models.BPE(model_config["vocab"], merges, cache_capacity=0, **options)


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_punctuation: np.ndarray
) -> np.ndarray:
    """Find split points: between texts, before a word's leading space, around its leading newline, and before trailing punctuation."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_separator = (data == ord(" ")) | (data == ord("\n"))
    # Ignore the last byte of each text, because the byte after it belongs to the next text.
    is_separator[offsets[offsets > 0] - 1] = False
    separators = np.flatnonzero(is_separator)
    separators = separators[_IS_NON_SPACE_BYTE[data[separators + 1]]]
    is_boundary[separators] = is_boundary[
        separators[data[separators] == ord("\n")] + 1
    ] = True
    pair_starts = np.flatnonzero(
        np.frombuffer(data[2:].tobytes().translate(is_punctuation), bool)
    )
    is_boundary[
        pair_starts[_IS_WORD_BOUNDARY[data[pair_starts], data[pair_starts + 1]]] + 2
    ] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
