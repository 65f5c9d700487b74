"""Token ids of many texts, with each distinct word encoded once.

The tokenizer drops white space and never joins text across it, so a text's
ids are its words' ids one after another. Natural text repeats its words, and
looking them up is many times faster than encoding each text.
"""

from __future__ import annotations

from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tickwise.llm.text import worker_state

#: Words remembered by one worker before it starts afresh; about 150 bytes each.
REMEMBERED = 400_000
_JOINED = 1000


class WordIds:
    def __init__(self, path: str, plain_specials: bool) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        #: The same model for ASCII words in lower case, which need no other preparation.
        self.simple = Tokenizer(self.tokenizer.model)
        self.simple.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_piece[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self.at = {"": 0}
        self.begin, self.ids, self.used = np.zeros(2, np.int64), np.zeros(1 << 20, np.int32), 0

    def _keep(self, words: list[str], sizes: np.ndarray, ids: np.ndarray) -> None:
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used : self.used + len(ids)] = ids
        self.at.update(zip(words, range(len(self.at), len(self.at) + len(words))))
        self.begin = np.concatenate((self.begin, self.used + np.cumsum(sizes, dtype=np.int64)))
        self.used += len(ids)

    def _add(self, words: list[str]) -> None:
        """Encode new words, those of letters and closing punctuation many at a time.

        Such a word is one piece for the tokenizer, or two, and the last token
        of a piece is marked in the vocabulary, which tells the words apart.
        """
        simple, letters, odd = [], [], []
        for word in words:
            core = word.rstrip(punctuation)
            if core and not core.isalpha():
                odd.append((word, 0, word))
            elif not word.isascii():
                letters.append((word, 1 + (core != word), word))
            elif core and core != word:
                simple.append((word, 2, f"{core} {word[len(core):]}".lower()))
            else:
                simple.append((word, 1, word.lower()))
        for tokenizer, group in ((self.simple, simple), (self.tokenizer, letters)):
            for i in range(0, len(group), _JOINED):
                part, pieces, text = zip(*group[i : i + _JOINED])
                ids = np.array(tokenizer.encode(" ".join(text), add_special_tokens=False).ids, np.int32)
                end, last = np.flatnonzero(self.ends_piece[ids]) + 1, np.cumsum(pieces) - 1
                if len(end) == last[-1] + 1:
                    self._keep(part, np.diff(end[last], prepend=0), ids)
                else:
                    odd += group[i : i + _JOINED]
        if odd:
            found = [self.tokenizer.encode(word, add_special_tokens=False).ids for word, _, _ in odd]
            self._keep([x[0] for x in odd], [len(x) for x in found], np.concatenate([np.array(x, np.int32) for x in found]))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text's followed by ``end``, and how many each has; null is empty."""
        if len(self.at) > REMEMBERED:
            self._clear()
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # names of special tokens keep their case
            texts = pc.ascii_lower(texts)
        split = pc.split_pattern(texts, " ")
        counts = split.value_lengths().to_numpy()
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in distinct if w not in self.at]:
            self._add(new)
        k = np.fromiter(map(self.at.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        begin, size = self.begin[k], self.begin[k + 1] - self.begin[k]
        last = np.cumsum(counts) - 1  # the last word of each text
        ends = np.cumsum(size)
        total = np.diff(ends[last], prepend=0) + 1
        out = np.full(int(total.sum()), end, np.int32)
        keep = np.ones(len(out), bool)
        keep[np.cumsum(total) - 1] = False
        out[keep] = self.ids[np.repeat(begin - (ends - size), size) + np.arange(ends[-1])]
        return out, total


def word_ids(path: str, plain_specials: bool = False) -> WordIds:
    """This worker's encoder. ``plain_specials``: the names of special tokens in a text are ordinary text."""
    return worker_state(f"ids {path} {plain_specials}", lambda: WordIds(path, plain_specials))
