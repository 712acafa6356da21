"""Token ids of whole texts with a public tokenizer, at the speed of a dictionary.

Encoding is far slower than looking a word up, and a corpus repeats its words.
The tokenizers this serves split a text at white space before anything else,
so a text's ids are those of its words in a row.  Each worker process keeps the
ids of the words it has met, in memory of bounded size.
"""

from __future__ import annotations

import json
import re
import string
import unicodedata

import numpy as np
from tokenizers import Tokenizer

_KEPT_WORDS = 500_000
_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and lower-cases letters.

    The tokenizer is given as the text of its JSON file.  Runs of letters must
    be split from punctuation, which is tried out on a sample when it is made.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._words: dict[str, bytes] = {"": b""}
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = [token.lower() for token in added]
        # ASCII punctuation at the end of a word, which the tokenizer splits from letters and
        # digits anyway.  Characters of added tokens stay, so that no such token is cut,
        # and so does what follows İ, whose small form ends in a combining dot.
        marks = re.escape("".join(set(string.punctuation) - set("'_").union(*added)))
        self._ending = re.compile(rf"(?<=[^\W_İ])[{marks}]+(?=[ \n])")
        for sample in ("Words, in a row! |Ünd", "a. b"):
            if self.encode(sample) != self._whole(sample):
                raise ValueError("this tokenizer does not split texts into words")

    @classmethod
    def of(cls, definition: str) -> "WordEncoder":
        """The encoder of this process; what it has learned serves later tasks too."""
        if definition not in _encoders:
            _encoders[definition] = cls(definition)
        return _encoders[definition]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned little-endian numbers of ``dtype``."""
        # Lower-casing and cutting off endings only make equal words meet.  Texts whose ids
        # could change by it stay as they are: the small forms of a few capitals depend on their
        # place, accents may join small letters only, and added tokens are told by their case.
        form = text.lower()
        if ("Σ" in text or "İ" in text or not unicodedata.is_normalized("NFC", form)
                or any(token in form for token in self._added)):
            form = text
        words = self._ending.sub(r" \g<0>", form).replace("\n", " ").split(" ")
        known = self._words
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > _KEPT_WORDS:
                known.clear()
            self._learn([w for w in set(words) if w not in known])
        return b"".join([known[w] for w in words])

    def _learn(self, words: list[str]) -> None:
        """Encodes runs of letters in one call and cuts the ids where the runs end, all others singly."""
        runs = [w for w in words if w.isalpha()]
        encoded = self._tokenizer.encode(" ".join(runs), add_special_tokens=False)
        owners = np.array(encoded.word_ids, np.int64)
        if len(owners) and owners[-1] == len(runs) - 1:
            ids, size = np.array(encoded.ids, self.dtype).tobytes(), self.dtype.itemsize
            cuts = (np.append(np.searchsorted(owners, np.arange(len(runs))), len(owners)) * size).tolist()
            self._words.update(zip(runs, [ids[a:b] for a, b in zip(cuts, cuts[1:])]))
        for word in words:
            if word not in self._words:
                self._words[word] = self._whole(word)

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()


def definition_of(path: str) -> str:
    """The text of a tokenizer's JSON file, read once and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return json.dumps(json.load(file), ensure_ascii=False)
