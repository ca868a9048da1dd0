"""Serialisable tokenizers for use on executors. Token ids are packed into bytes as little-endian uint32 values."""

import os
import re
import struct
from array import array
from base64 import b64decode
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from streetledger.llm.arrays import concat_ranges

ID_BYTES = 4

# Large slices are more efficient because each distinct word is encoded once per slice.
SLICE_BYTES = 2**23

# Pre-tokenization regex for byte-level BPE. Rank files don't include one.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Matches chunks of up to 4,096 characters, ending at the end of the text or, where possible, at the end of a word.
_CHUNK_PATTERN = re.compile(r".{1,4096}+\Z|.{0,4095}\S(?=[ \t\n])|.{4096}", re.DOTALL)

# Alphabetic Latin-1 characters.
_PLAIN_LETTERS = frozenset(filter(str.isalpha, map(chr, range(256))))
_PROBE_TEXT = "  The QUICK fox's den,\tIn 2024: naïve Ωμέγα!\n\nWhy? So; it (ends)... Unbelievably x-ray.\r\nEnd "


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve a bare tokenizer file name against ``TOKENIZER_DIR``; return any other path as given."""
    return (
        Path(name)
        if os.path.dirname(name)
        else Path(os.environ.get("TOKENIZER_DIR", ""), name)
    )


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids into bytes as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_full_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _pre_tokenize(tokenizer: Tokenizer, letter: str) -> str:
    normalised = (
        tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter
    )
    return "".join(
        piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
    )


def _encode_by_words(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    """Encode texts by tokenizing each distinct word once. The tokenizer must ignore case and whitespace.

    Normalisation and pre-tokenization dominate the run time, and words made of Latin-1 letters can bypass both.
    """
    spaced_texts = pc.replace_substring_regex(
        pa.array(texts, pa.large_string()), "([a-z])([,.]) ", r"\1 \2 "
    )
    word_lists = pc.ascii_split_whitespace(spaced_texts)
    words = word_lists.flatten().dictionary_encode()
    tokenize = tokenizer.model.tokenize
    translation_table = {
        ord(letter): _pre_tokenize(tokenizer, letter) for letter in _PLAIN_LETTERS
    }
    ids, offsets = array("I"), array("q", [0])
    for word in words.dictionary.to_numpy(zero_copy_only=False):
        if _PLAIN_LETTERS.issuperset(word):
            ids.extend(
                [token.id for token in tokenize(word.translate(translation_table))]
            )
        else:
            ids.extend(_encode_full_text(tokenizer, word))
        offsets.append(len(ids))
    token_ids = np.array(ids, "<u4")
    starts = np.array(offsets)
    lengths = np.diff(offsets)
    word_indices_by_text = np.split(
        words.indices.to_numpy(), word_lists.offsets.to_numpy()[1:-1]
    )
    return [
        token_ids[concat_ranges(starts[indices], lengths[indices])].tobytes()
        for indices in word_indices_by_text
    ]


class Encoder:
    """Encoder backed by a ``tokenizers`` file, which is read on the driver and parsed lazily in each task.

    If ``specials_as_text`` is set, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, name: str, specials_as_text: bool = False):
        self._definition = resolve_tokenizer_path(name).read_text("utf-8")
        self._specials_as_text = specials_as_text

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The loaded tokenizer, with truncation and padding disabled regardless of the file's settings."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    @cached_property
    def _goes_by_words(self) -> bool:
        """Whether word-by-word encoding produces the same ids as full-text encoding."""
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        only_markup_added = all(
            token.content[0] in "<[" and " " not in token.content
            for token in added_tokens
        )
        if not only_markup_added or not self.tokenizer.pre_tokenizer:
            return False
        return _encode_by_words(self.tokenizer, [_PROBE_TEXT]) == [
            pack_ids(_encode_full_text(self.tokenizer, _PROBE_TEXT))
        ]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed token ids, without adding special tokens."""
        decoded = [text.decode(errors="replace") for text in texts]
        if self._goes_by_words:
            return _encode_by_words(self.tokenizer, decoded)
        return [pack_ids(_encode_full_text(self.tokenizer, text)) for text in decoded]

    def ids_of(self, text: str) -> list[int]:
        """Encode a single text as token ids, without adding special tokens."""
        return _encode_full_text(self.tokenizer, text)

    def text_of(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        return self.tokenizer.decode(
            np.asarray(ids).tolist(), skip_special_tokens=False
        )


class RankEncoder:
    """Lossless byte-level BPE from a ``tiktoken`` rank file. Has no special tokens and is faster than ``Encoder``."""

    def __init__(self, name: str, pattern: str = SPLIT_PATTERN):
        self._definition = resolve_tokenizer_path(name).read_bytes()
        self._pattern = pattern

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {
            int(rank): b64decode(token)
            for token, rank in map(bytes.split, self._definition.splitlines())
        }

    @cached_property
    def _encoding(self) -> Encoding:
        ranks = {token: rank for rank, token in self._tokens.items()}
        return Encoding(
            "ranks", pat_str=self._pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(
            map(self._tokens.get, range(max(self._tokens) + 1)), pa.large_binary()
        )

    def ids_of(self, text: str) -> list[int]:
        """Encode a single text as token ids.

        The text is encoded in chunks because a very long run of letters or spaces would hang or crash ``tiktoken``.
        Chunking only changes the ids when a chunk has no word boundary, and they still decode to the same text.
        """
        ids: list[int] = []
        for chunk in _CHUNK_PATTERN.findall(text):
            ids += self._encoding.encode_ordinary(chunk)
        return ids

    def text_of(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode token ids to text. Bytes are concatenated in Arrow to avoid creating a Python object per token."""
        tokens = self._spellings.take(np.asarray(ids, np.int32))
        *_, data_buffer = tokens.buffers()
        return (
            data_buffer[: tokens.total_values_length]
            .to_pybytes()
            .decode(errors="replace")
        )


def load_plain_text_encoder(name: str) -> Encoder | RankEncoder:
    """Load a ``.tiktoken`` or ``tokenizers`` file as an encoder that treats special token strings as plain text."""
    return (
        RankEncoder(name)
        if name.endswith(".tiktoken")
        else Encoder(name, specials_as_text=True)
    )
