"""Token ids of texts, encoded once per distinct word.

A byte-level tokenizer never joins characters across a single space between
two other characters: the space opens the next word. Such words can be
encoded apart from each other and remembered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from ticketlens.llm.batches import Remembered, token_ids

#: How byte-level vocabularies write a space.
SPACE = "\u0120"


class WordEncoder:
    """Ids as the tokenizer gives them for the whole text, as little-endian uint32 bytes."""

    def __init__(self, tokenizer_path: str, keep: int = 400_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.known = Remembered(keep)
        self.marks = dict(zip(".,", self._encode([".", ","])))
        self.opens = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token[:1] == SPACE]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in token_ids(self.tokenizer, texts)]

    def _encode_words(self, words: list[str], step: int = 500) -> Iterator[bytes]:
        """Ids of each word with a space before it. Words go together as one text, cut where a token opens with a space."""
        joined = [" " + " ".join(words[i:i + step]) for i in range(0, len(words), step)]
        for ids in token_ids(self.tokenizer, joined, 10):
            ids = np.array(ids, "<u4")
            ends = [*(4 * np.flatnonzero(self.opens[ids])).tolist(), ids.nbytes]
            coded = ids.tobytes()
            yield from (coded[a:b] for a, b in zip(ends, ends[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.split(" ") for t in texts]
        self.known.make_room()
        new = self.known.missing(set().union(*(words[1:] for words in split)))
        # White space beside a split space belongs to the same run: those texts are encoded whole.
        loose = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        # A full stop or comma behind letters is a token of its own, so such a word needs only its letters encoded.
        marked = [w for w in new if w[-1:] in self.marks and w[:-1].isalpha()]
        plain = {w[:-1] for w in marked}
        fresh = [*(set(new) - loose - set(marked)), *self.known.missing(plain - set(new))]
        self.known.update(zip(fresh, self._encode_words(fresh), strict=True))
        self.known.update((w, self.known[w[:-1]] + self.marks[w[-1]]) for w in marked)
        whole = [i for i, words in enumerate(split)
                 if len(words) > 1 and (not words[0] or words[0][-1].isspace() or not loose.isdisjoint(words[1:]))]
        for i in whole:
            split[i] = [texts[i]]
        known = self.known.__getitem__
        heads = self._encode([words[0] for words in split])
        return [head + b"".join(map(known, words[1:])) for head, words in zip(heads, split)]


@lru_cache(1)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """The encoder of this Python worker: its memory serves all tasks that run here."""
    return WordEncoder(tokenizer_path)
