"""Token ids of whole texts by a word-level BPE of the tokenizers library.

The tokenizer drops white space and never joins characters across it, so the ids of a
text are those of its words in turn. A worker encodes each distinct word once and keeps
it, which is many times faster than encoding every text anew.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from petstar.llm.words import text_bytes

#: Distinct words a worker keeps; beyond that it starts afresh. Changes speed only.
CACHE_WORDS = 500_000
#: Characters that start a piece of their own after a plain Latin letter.
_SPLIT_AFTER_LETTER = r"([A-Za-z])([.,!;:?%$&*#])"
#: Words of the letters a-z and the accented ones of western Europe, which are single characters.
_LATIN_WORD = "^[a-zß-öø-ÿ]+$"


class WordEncoder:
    """Encodes texts with the byte-level tokenizer of one file, which must ignore white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # Letters need no normalising but lower case, so the bare model encodes them, byte for character.
        self._letters = Tokenizer(self.tokenizer.model)
        self._letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        as_text = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._byte = {ord(" "): " ", ord("\n"): "\n"}
        for letter in map(chr, range(0xA0, 0x100)):
            self._byte.update(zip(letter.encode(), as_text(letter)[0][0]))
        suffix = np.zeros(self.tokenizer.get_vocab_size(with_added_tokens=True) + 1, bool)
        for token, number in self.tokenizer.get_vocab(with_added_tokens=True).items():
            suffix[number] = token.endswith("</w>")
        self._ends_word = suffix
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._first = np.zeros(1, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _encode_new(self, words: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words one after another, and the number of ids of each."""
        if letters:
            # Each word is one piece, whose last token alone carries the end mark.
            text = " ".join(words).lower().encode().decode("latin-1").translate(self._byte)
            ids = np.array(self._letters.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=0)
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(x) for x in found], np.int64)

    def _learn(self, words: pa.Array) -> None:
        letters = pc.match_substring_regex(words, _LATIN_WORD)
        for group, plain in ((words.filter(letters), True), (words.filter(pc.invert(letters)), False)):
            for at in range(0, len(group), 2_000):
                part = group.slice(at, 2_000)
                ids, counts = self._encode_new(part.to_pylist(), plain)
                self._ids = np.concatenate([self._ids, ids])
                self._first = np.concatenate([self._first, self._first[-1] + np.cumsum(counts)])
            self._known = pa.concat_arrays([self._known, group])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order (uint32), and where each text begins and the last ends.

        Null and empty texts have no ids.
        """
        data, bounds = text_bytes(texts)
        # Lower-casing first finds more words known. It is left out where a text may hold the
        # written form of a special token, whose case counts, and before a combining mark (U+0300 to
        # U+036F): some letters are one character with it in lower case only.
        if b"<|" not in data.tobytes():
            marked = np.append((data[1:] == 0xCC) | (data[1:] == 0xCD), False)[:len(data)]
            data = np.where((data >= 0x41) & (data <= 0x5A) & ~marked, data | 0x20, data)
        texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(data))
        texts = pc.replace_substring_regex(texts, _SPLIT_AFTER_LETTER, r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        bounds = words.offsets.to_numpy()
        coded = words.values.dictionary_encode()
        if len(self._known) > CACHE_WORDS:
            self._forget()
        row = pc.index_in(coded.dictionary, value_set=self._known)
        if row.null_count:
            self._learn(coded.dictionary.filter(row.is_null()))
            row = pc.index_in(coded.dictionary, value_set=self._known)
        row = row.to_numpy()[coded.indices.to_numpy()]
        counts = self._first[row + 1] - self._first[row]
        place = np.zeros(len(row) + 1, np.int64)
        np.cumsum(counts, out=place[1:])
        ids = self._ids[np.repeat(self._first[row] - place[:-1], counts) + np.arange(place[-1])]
        return ids, place[bounds - bounds[0]]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that a Python worker keeps from task to task."""
    return WordEncoder(path)
