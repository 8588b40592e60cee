"""Wrappers for pretrained tokenizers that identify where text can be split without changing its tokens.

Tokenizer files are loaded inside tasks, so their paths must be valid on every executor.
"""

import json
import os
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from touchline.llm.batches import from_flat_bytes, to_flat_bytes, hash_values

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 48 << 20


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> "PieceTokenizer | JsonTokenizer":
    """Load a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file. Neither adds special tokens."""
    return JsonTokenizer(path) if path.endswith(".json") else PieceTokenizer(path)


class PieceTokenizer:
    """Wrapper for a SentencePiece model."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)

    @cached_property
    def spellings(self) -> list[bytes]:
        """The decoded bytes of each token id; empty for special tokens."""

        def decode_token(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            if self._model.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            is_special = self._model.is_control(token_id) or self._model.is_unknown(
                token_id
            )
            return b"" if is_special else piece.replace("▁", " ").encode()

        return [
            decode_token(token_id) for token_id in range(self._model.get_piece_size())
        ]

    def counts(self, texts: pa.Array) -> list[int]:
        """Return the token count of each text."""
        return [len(self._model.encode(text)) for text in texts.to_pylist()]

    def token_ends(self, text: str) -> np.ndarray:
        """Return the exclusive end character offset of each token in ``text``."""
        ends = np.cumsum(self._widths[self._model.encode(text)])
        # The model only ever adds a prefix, so align the offsets to the end of the text.
        return ends - ends[-1:] + len(text)

    def separates(self, left_char: str, right_char: str) -> bool:
        """Return whether splitting between two characters is guaranteed not to change the tokens on either side.

        This holds if no vocabulary piece contains the pair, since no merge can then cross the boundary.
        """
        return (
            self._keeps_text
            and (left_char + right_char).replace("▁", " ") not in self._joined
        )

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.array(
            [
                sum(byte >> 6 != 0b10 for byte in token_bytes)
                for token_bytes in self.spellings
            ]
        )

    @cached_property
    def _joined(self) -> set[str]:
        return {
            left + right
            for piece in self.spellings
            for left, right in pairwise(piece.decode(errors="ignore"))
        }

    @cached_property
    def _keeps_text(self) -> bool:
        """Whether the model round-trips a probe string that normalization or unknown tokens would alter."""
        probe = " A  ﬁ\té\U00020000 "
        return b"".join(
            self.spellings[token_id] for token_id in self._model.encode(probe)
        ).endswith(probe.encode())


class JsonTokenizer:
    """Wrapper for a ``tokenizers`` model that splits texts at safe boundaries and caches each word's encoding."""

    def __init__(self, path: str):
        self._model = tokenizers.Tokenizer.from_file(path)
        self._model.no_truncation()
        self._model.no_padding()
        self._cuts = _build_safe_split_table(self._model)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts in one flat array, and each text's offsets into it."""
        data, text_offsets = to_flat_bytes(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = self._cuts.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        if self._cuts.any():
            # No character from U+00C0 to U+07FF is whitespace, so a space after one also starts a word.
            is_word_start[2:-1] |= (
                (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF) & (data[2:] == ord(" "))
            )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        ids, id_offsets = to_flat_bytes(
            self._recall(from_flat_bytes(data, word_offsets))
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return np.diff(self.encode(texts)[1])

    def token_ends(self, text: str) -> np.ndarray:
        """Return the exclusive end character offset of each token in ``text``."""
        return np.array(
            [
                end
                for _, end in self._model.encode(text, add_special_tokens=False).offsets
            ]
        )

    def separates(self, left_char: str, right_char: str) -> bool:
        """Return whether splitting between two characters is guaranteed not to change the tokens on either side."""
        return (left_char + right_char).isascii() and self._cuts[
            ord(left_char), ord(right_char)
        ]

    def _forget(self) -> None:
        """Reset the cache: the words, their token ids, and the index from sorted word hashes to cache slots."""
        self._words = self._ids = pa.array([], pa.large_binary())
        self._hashes, self._numbers = np.empty(0, np.uint64), np.empty(0, np.int32)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding only cache misses unless there is a hash collision."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        encoded_hashes = pa.array(hash_values(words)).dictionary_encode()
        hashes = encoded_hashes.dictionary.to_numpy()
        codes = encoded_hashes.indices.to_numpy()
        word_idx, slots = np.empty((2, len(hashes)), np.int32)
        word_idx[codes] = np.arange(len(codes))
        order = np.argsort(hashes)
        starts, ends = (
            np.searchsorted(self._hashes, hashes[order], side)
            for side in ("left", "right")
        )
        is_cached = starts < ends
        misses = order[starts == ends]
        slots[order[is_cached]], slots[misses] = self._numbers[starts[is_cached]], len(
            self._words
        ) + np.arange(len(misses))

        self._hashes = np.insert(self._hashes, starts[~is_cached], hashes[misses])
        self._numbers = np.insert(self._numbers, starts[~is_cached], slots[misses])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(word_idx[misses]))]
        )
        self._words = pa.concat_arrays([self._words, words.take(word_idx[misses])])
        no_collision = self._words.take(slots[codes]).equals(words)
        return (
            self._ids.take(slots[codes]) if no_collision else self._encode_words(words)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_strings = (
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        encoding = self._model.encode(
            word_strings, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return from_flat_bytes(np.array(encoding.ids, TOKEN_ID_DTYPE), offsets)


def _build_safe_split_table(model: tokenizers.Tokenizer) -> np.ndarray:
    """Build a lookup table of the byte pairs that a byte-level model always splits. It is all false for other models.

    The byte-level regex never joins whitespace to the preceding text or appends other characters to a run of
    letters or digits, and it looks no further ahead than that.
    """
    safe_splits = np.zeros((256, 256), bool)
    pre_tokenizer_config = (
        json.loads(model.pre_tokenizer.__getstate__()) if model.pre_tokenizer else {}
    )
    added_tokens = model.get_added_tokens_decoder().values()
    is_byte_level = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }.items() <= pre_tokenizer_config.items()
    if (
        not is_byte_level
        or model.normalizer
        or any(
            t.lstrip or t.rstrip or t.single_word or " " in t.content
            for t in added_tokens
        )
    ):
        return safe_splits
    is_alphanumeric = np.array([chr(byte).isalnum() for byte in range(128)])
    safe_splits[:128, :128] = np.outer(is_alphanumeric, ~is_alphanumeric)
    safe_splits[ord("!") : ord("~") + 1, list(b" \t\r\n")] = True
    for token in added_tokens:
        for pair in pairwise(token.content.encode()):
            safe_splits[pair] = False
    return safe_splits
