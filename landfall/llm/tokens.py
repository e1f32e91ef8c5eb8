"""Token ids for runs of texts inside a task, by a tokenizer file of the ``tokenizers`` library."""

import re
import string
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from landfall.llm.batches import to_binary_array, to_utf8_bytes, lengths_to_offsets

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 1024

# Common letters of several scripts. Every version of Unicode calls them letters, so a word of them is never split.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џぁ-んァ-ヶ一-龥가-힣]+$"
_SPECIAL_TOKEN_PATTERN = r"<[A-Za-z0-9_|/]+>"

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?"))
# In a byte-level vocabulary a visible Latin-1 character stands for its own byte. The other bytes follow from 256 on.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in _BYTES]
)
_BYTE_TO_SYMBOL = np.where(_IS_VISIBLE, _BYTES, 255 + np.cumsum(~_IS_VISIBLE)).astype(
    "<u4"
)


class Encoder:
    """Gives the ids that the tokenizer gives with ``add_special_tokens=False``.

    A byte-level tokenizer never joins white space to what stands before it, nor punctuation to a letter. Its texts are
    therefore cut there, and each distinct word is encoded once and remembered, which is several times faster. Other
    tokenizers get whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_byte_level(self._tokenizer)
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``texts`` (none null) end to end, and how many each text has."""
        if not self._by_words:
            ids = [
                one.ids
                for one in self._tokenizer.encode_batch_fast(
                    texts.to_pylist(), add_special_tokens=False
                )
            ]
            return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), np.array(
                list(map(len, ids))
            )
        data, lengths = to_utf8_bytes(texts)
        text_offsets = lengths_to_offsets(lengths)
        cuts = _word_offsets(data, text_offsets)
        words = to_binary_array(data, cuts).dictionary_encode()
        ids, sizes = to_utf8_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            np.diff(lengths_to_offsets(sizes)[np.searchsorted(cuts, text_offsets)])
            // TOKEN_DTYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Each word's ids as bytes."""
        # Hashing this run's words and probing with the known ones is cheaper than the other way round.
        found = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        unknown = np.flatnonzero(places < 0)
        is_plain = pc.match_substring_regex(
            words.take(unknown).cast(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain = unknown[is_plain]
        others = unknown[~is_plain]
        ordered = np.concatenate([plain, others])
        places[ordered], new = len(self._known_ids) + np.arange(
            len(ordered)
        ), words.take(ordered)
        calls = self._encode_new(words.take(plain), self._by_model), self._encode_new(
            words.take(others), self._in_full
        )
        encoded = pa.concat_arrays([self._known_ids, *chain(*calls)])
        if self._known_words.nbytes + encoded.nbytes < _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new]),
                encoded,
            )
        return encoded.take(places)

    def _encode_new(
        self, words: pa.Array, ids_of: Callable[[pa.Array], list[int]]
    ) -> Iterator[pa.Array]:
        """Encode many words per call. The number of bytes that each token stands for shows where a word ends."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            some = words.slice(start, _WORDS_PER_CALL)
            ids = np.array(ids_of(some), TOKEN_DTYPE)
            bounds = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                lengths_to_offsets(to_utf8_bytes(some)[1]),
            )
            yield to_binary_array(ids, bounds * TOKEN_DTYPE.itemsize)

    def _in_full(self, words: pa.Array) -> list[int]:
        """The ids of any words, end to end."""
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids

    def _by_model(self, words: pa.Array) -> list[int]:
        """The ids of plain words, end to end. They need no splitting, which is over half of the tokenizer's work."""
        data, sizes = to_utf8_bytes(words)
        symbols = _BYTE_TO_SYMBOL[data].tobytes().decode("utf-32-le")
        tokenize = self._tokenizer.model.tokenize
        bounds = pairwise(lengths_to_offsets(sizes).tolist())
        return [
            token.id for start, end in bounds for token in tokenize(symbols[start:end])
        ]


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and all(re.fullmatch(_SPECIAL_TOKEN_PATTERN, token.content) for token in added)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """The ends of the texts, each stop after a letter, and each space or line feed that surely follows no blank."""
    blanks = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[blanks + 2] = ~_trailing_whitespace_lookup()[data[blanks], data[blanks + 1]]
    stops = np.flatnonzero(_IS_PUNCTUATION.take(data[1:]))
    is_cut[stops + 1] = _IS_LETTER[data[stops]]
    is_cut[text_offsets] = True
    return np.flatnonzero(is_cut)


@lru_cache(maxsize=1)
def _trailing_whitespace_lookup() -> np.ndarray:
    """(byte, next byte): whether UTF-8 text that ends so may end in white space."""
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        *earlier, last = space.encode()
        table[earlier[-1] if earlier else slice(None), last] = True
    return table
