"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
MEMORY_BYTES = 48 * 1024 * 1024
MAX_MEMORY_CHUNKS = 256
WORDS_AT_ONCE = 256
# Exclude the dotted capital I, whose lowercase form ends in a combining mark.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁ]+"
# Latin or Cyrillic letters, then sentence punctuation. Such a word has no combining mark, digit or
# apostrophe, so lowercasing it and splitting off its punctuation cannot change its token ids.
_PLAIN_WORD = f"^{_LETTERS}[.,;:!?]*$"
_PROBE = "It's 12 o'clock,  Ünïcode\n\tFans: (x+y) ok?! Yes."


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file accessible to every executor, and the end-of-document token id.

    ``by_word`` encodes each distinct word once, which is many times faster. It requires a tokenizer
    that ignores case and whitespace and never merges a word with its punctuation. Encoding raises
    ``ValueError`` if the tokenizer is found to be incompatible.
    """

    path: str
    end_id: int
    by_word: bool = False

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """Encode UTF-8 texts as little-endian uint32 token ids, appending ``end_id`` to each.

        No other special tokens are added, but one that appears literally in a text gets its own id.
        """
        end_token = self.end_id.to_bytes(ID_BYTES, "little")
        encoder = _get_encoder(self.path, self.by_word)
        if self.by_word:
            return [ids + end_token for ids in encoder.by_word(texts).to_pylist()]
        return [ids + end_token for ids in encoder.whole(texts.to_pylist())]


class _Encoder:
    """A tokenizer with a bounded word cache, reused for the lifetime of a worker."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _build_word_table(pa.array([], pa.string()), self.whole)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocab.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def whole(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def by_word(self, texts: pa.Array) -> pa.BinaryArray:
        return _encode_by_word(
            texts, lambda words: _encode_by_word(_normalize_words(words), self._recall)
        )

    def _recall(self, words: pa.StringArray) -> pa.BinaryArray:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        hits = self._memory.filter(pc.is_in(self._memory["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        is_alphabetic = pc.match_substring_regex(misses, f"^{_LETTERS}$")
        new_entries = [
            _build_word_table(misses.filter(is_alphabetic), self._as_one_text),
            _build_word_table(misses.filter(pc.invert(is_alphabetic)), self.whole),
        ]
        self._memory = pa.concat_tables([self._memory, *filter(len, new_entries)])
        while self._memory.nbytes > MEMORY_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            self._memory = self._memory[: len(self._memory) // 2]
        if self._memory["word"].num_chunks > MAX_MEMORY_CHUNKS:
            self._memory = self._memory.combine_chunks()
        lookup = pa.concat_tables([hits, *new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _as_one_text(self, words: list[bytes]) -> list[bytes]:
        """Encode alphabetic words like ``whole``, at half the cost if tokens mark word ends."""
        [encoded] = self.whole([b" ".join(words)])
        ends = ID_BYTES * (
            1 + np.flatnonzero(self._ends_word[np.frombuffer(encoded, np.uint32)])
        )
        if len(ends) != len(words):
            return self.whole(words)
        return [encoded[start:end] for start, end in pairwise([0, *ends.tolist()])]


def _build_word_table(
    words: pa.StringArray, encode: Callable[[list[bytes]], list[bytes]]
) -> pa.Table:
    word_bytes = words.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    ids = []
    for start in range(0, len(word_bytes), WORDS_AT_ONCE):
        ids += encode(word_bytes[start : start + WORDS_AT_ONCE])
    return pa.table({"word": words, "ids": pa.array(ids, pa.binary())})


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.StringArray], pa.Array]
) -> pa.BinaryArray:
    """Encode each distinct word once, then concatenate the token ids for each text."""
    word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
    words = word_lists.flatten().dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")


def _normalize_words(words: pa.StringArray) -> pa.StringArray:
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(words), r"[.,;:!?]+$", r" \0"
    )
    return pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalized, words)


@lru_cache(maxsize=2)
def _get_encoder(path: str, by_word: bool) -> _Encoder:
    encoder, probe = _Encoder(path), [_PROBE.encode()]
    if by_word and encoder.by_word(pa.array(probe)).to_pylist() != encoder.whole(probe):
        raise ValueError(f"the tokenizer {path} cannot be used word by word")
    return encoder
