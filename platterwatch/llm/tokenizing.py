"""Encode texts as token ids inside a Spark task, using the ``tokenizers`` library."""

import os
import string
from functools import lru_cache, partial
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from platterwatch.llm.batches import Ragged, lengths_to_offsets, text_chunks, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_REMEMBERED_BYTES = 80 << 20
# Cache overhead per piece, excluding its text and token ids.
_BYTES_PER_PIECE = 128
_ENCODED_BYTES_AT_ONCE = 1 << 11
# Latin, Greek and Cyrillic letters present in every Unicode version. The pre-tokenizer never splits
# a run of them.
_LETTER_RUN = r"^ ?[A-Za-zÀ-ÖØ-öø-ſ\x{3B1}-\x{3C9}\x{410}-\x{44F}]+$"
_RUNS_AT_ONCE = 64
# The control character used as a word separator, and its token in a byte-level vocabulary.
_FENCE, _FENCE_TOKEN = "\x01", "\u0101"


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_ALPHANUMERIC = _byte_mask((string.ascii_letters + string.digits).encode())
_OTHER_ASCII = _byte_mask(bytes(range(128))) & ~_ALPHANUMERIC
# The leading UTF-8 bytes of all control and whitespace characters.
_MAY_START_SPACE = _byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``.

    The contents are shipped to the tasks, so the file only needs to exist on the driver.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def _build_run_tokenizer(
    model: models.Model, vocabulary: dict[str, int]
) -> Tokenizer | None:
    """Build a byte-level tokenizer that skips regex word splitting.

    Returns None unless delimiting words with the separator is equivalent for this model.
    """
    is_plain_bpe = isinstance(model, models.BPE) and not (
        model.ignore_merges
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    )
    if not is_plain_bpe or [token for token in vocabulary if _FENCE_TOKEN in token] != [
        _FENCE_TOKEN
    ]:
        return None
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return tokenizer


class Encoder:
    """Encodes full texts exactly as the tokenizer does, without adding special tokens.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split there and
    each distinct piece is encoded once and cached. Texts are not split for other tokenizers, or if
    they contain a special token.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        # Disable the model's cache: it outlives the model and would leak memory with every task.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self._cuts_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
            and not any(" " in special for special in self._specials)
        )
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )
        self._for_runs = _build_run_tokenizer(tokenizer.model, vocabulary)
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the uint32 token ids of each text. Texts must not be null."""
        if self._known_bytes + self._ids.values.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        data = utf8_bytes(texts)
        split_offsets = self._cuts(texts, data)
        pieces = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1,
            pa.py_buffer(split_offsets),
            pa.py_buffer(data.values),
        )
        dict_encoded = pieces.dictionary_encode()
        piece_indices = Ragged(
            dict_encoded.indices.to_numpy(),
            np.searchsorted(split_offsets, data.offsets),
        )
        return piece_indices.substitute(self._ids_of(dict_encoded.dictionary))

    def _cuts(self, texts: pa.Array, data: Ragged) -> np.ndarray:
        is_boundary = np.zeros(len(data.values) + 1, bool)
        if self._cuts_words:
            prev_bytes = data.values[:-1]
            next_bytes = data.values[1:]
            is_boundary[1:-1] = _ALPHANUMERIC.take(prev_bytes) & _OTHER_ASCII.take(
                next_bytes
            )
            is_boundary[:-2] |= (prev_bytes == ord(" ")) & ~_MAY_START_SPACE.take(
                next_bytes
            )
            for row in np.flatnonzero(self._spell_specials(texts)):
                is_boundary[data.offsets[row] : data.offsets[row + 1]] = False
        is_boundary[data.offsets] = True
        return np.flatnonzero(is_boundary)

    def _spell_specials(self, texts: pa.Array) -> np.ndarray:
        has_special = np.zeros(len(texts), bool)
        for special in self._specials:
            has_special |= np.asarray(pc.match_substring(texts, special))
        return has_special

    def _ids_of(self, pieces: pa.Array) -> Ragged:
        """Look up the token ids of distinct pieces, encoding and caching any cache misses."""
        keys = pieces.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        rows = np.fromiter(map(self._known.get, keys, repeat(-1)), np.int64, len(keys))
        if len(misses := np.flatnonzero(rows < 0)):
            uncached = pieces.take(misses)
            rows[misses] = len(self._ids.offsets) - 1 + np.arange(len(misses))
            self._ids = Ragged.stack([self._ids, self._encode_pieces(uncached)])
            self._known.update(zip(keys[misses], rows[misses].tolist()))
            self._known_bytes += uncached.nbytes + _BYTES_PER_PIECE * len(misses)
        return self._ids.take(rows)

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        """Encode each piece with the fastest exact strategy. ``pieces`` must not be empty."""
        values, offsets = data = utf8_bytes(pieces)
        first_byte, second_byte = (
            values.take(offsets[:-1] + i, mode="clip") for i in (0, 1)
        )
        is_plain = self._cuts_words & ~self._spell_specials(pieces)
        is_run = np.asarray(pc.match_substring_regex(pieces, _LETTER_RUN)) & bool(
            self._for_runs
        )
        is_word = (
            (data.lengths > 1)
            & (first_byte == ord(" "))
            & ~_MAY_START_SPACE[second_byte]
        )
        strategies = np.select([is_plain & is_run, is_plain & is_word], [0, 1], 2)
        runs, words, others = (
            pieces.filter(strategies == strategy) for strategy in range(3)
        )
        encoded_chunks = [
            *map(self._encode_runs, text_chunks(runs)),
            *map(self._encode_words, text_chunks(words, _ENCODED_BYTES_AT_ONCE)),
            *map(self._encode_each, text_chunks(others, _ENCODED_BYTES_AT_ONCE)),
        ]
        return Ragged.stack(encoded_chunks).take(
            np.argsort(np.argsort(strategies, kind="stable"))
        )

    def _encode_runs(self, runs: pa.Array) -> Ragged:
        """Encode letter runs, each a single word. Skipping word splitting halves the runtime."""
        words = runs.to_numpy(zero_copy_only=False).tolist()
        starts = range(0, len(words), _RUNS_AT_ONCE)
        texts = (
            _FENCE.join(words[start : start + _RUNS_AT_ONCE]) + _FENCE
            for start in starts
        )
        encode = partial(self._for_runs.encode_batch_fast, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encode([text])[0].ids for text in texts), np.uint32
        )
        is_separator = ids == self._for_runs.token_to_id(_FENCE_TOKEN)
        return Ragged(
            ids[~is_separator],
            lengths_to_offsets(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1),
        )

    def _encode_each(self, pieces: pa.Array) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(
            pieces.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return Ragged(ids, lengths_to_offsets(list(map(len, encodings))))

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode space-prefixed words as one concatenated text, which is twice as fast."""
        data = utf8_bytes(words)
        text = data.values.tobytes().decode()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), data.offsets),
        )

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._known_bytes = 0
        self._ids = Ragged(np.empty(0, np.uint32), np.zeros(1, np.int64))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, reusing it and its piece cache across tasks."""
    return Encoder(definition)
