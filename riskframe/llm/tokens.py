"""Token ids of whole texts, with a per-process cache of the pieces between blanks.

Corpora repeat their words, so encoding each distinct blank-delimited piece
once and joining the cached ids is several times faster than encoding every
text. It gives the same ids for tokenizers that never merge across a blank
that stands between two other characters; ``TextEncoder`` checks the rule on
the texts themselves and encodes texts with runs of blanks, or with the string
of a special token, as a whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import pairwise
from unicodedata import normalize

import numpy as np

#: Cached pieces per Python worker; at the limit the cache starts anew.
CACHE_PIECES = 300_000
#: Longer pieces are encoded but not kept, so the cache stays small.
CACHE_LENGTH = 64
#: Punctuation that the tokenizers never join to a letter before it.
MARKS = frozenset(".,;:!?")
#: New pieces encoded as one text.
GROUP = 200


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The JSON definition of a tokenizer file, read once by the driver and shipped with the tasks."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as f:
        return f.read()


def ends_in_letter(word: str) -> bool:
    """Whether a letter still ends the word once a tokenizer has composed and lowered it, not a combining mark."""
    return word[-1:].isalpha() and (word[-1] < "\x80" or normalize("NFC", normalize("NFC", word[-4:]).lower())[-1:].isalpha())


class TextEncoder:
    """Encodes texts as little-endian 32-bit token ids, exactly as the tokenizer encodes each whole text."""

    _shared: dict[int, TextEncoder] = {}

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache: dict[str, bytes] = {}
        # A mark that is one token of its own wherever it stands between pieces.
        self.mark = next(m for m in ("\n", " 0 ") if len(self.tokenizer.encode(m, add_special_tokens=False).ids) == 1)
        self.mark_id = self.tokenizer.encode(self.mark, add_special_tokens=False).ids[0]
        # Which tokens close a word, or, if the tokenizer has none for every byte, which hold the blank that opens one.
        vocabulary = self.tokenizer.get_vocab()
        self.closing = all(f"{c}</w>" in vocabulary for c in ByteLevel.alphabet())
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self.edge[[i for t, i in vocabulary.items() if (t.endswith("</w>") if self.closing else t.startswith("\u0120"))]] = True

    @classmethod
    def of(cls, definition: str) -> TextEncoder:
        """The encoder of this process for a definition, so its cache serves every later task."""
        key = hash(definition)
        if key not in cls._shared:
            cls._shared[key] = cls(definition)
        return cls._shared[key]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _grouped(self, pieces: list[str], between: str) -> Iterator[tuple[list[str], np.ndarray]]:
        """Groups of pieces, each encoded as one text."""
        groups = [pieces[i : i + GROUP] for i in range(0, len(pieces), GROUP)]
        for group, encoding in zip(groups, self.tokenizer.encode_batch_fast([between.join(g) for g in groups], add_special_tokens=False), strict=True):
            yield group, np.array(encoding.ids, "<u4")

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters after a blank, told apart by the token that opens or closes each.

        Every word has at least one such token. A group with more of them than
        words, as some capitals fall apart when lowered, is left out.
        """
        found: dict[str, bytes] = {}
        for group, ids in self._grouped(words, ""):
            edges = np.flatnonzero(self.edge[ids])
            if len(edges) == len(group):
                cuts = [0, *(4 * (edges + 1)).tolist()] if self.closing else [*(4 * edges).tolist(), 4 * len(ids)]
                data = ids.tobytes()
                found.update(zip(group, [data[a:b] for a, b in pairwise(cuts)], strict=True))
        return found

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Like ``_encode``, but many short pieces are encoded as one text and told apart by their edges or by a mark's id."""
        found = self._encode_words([p for p in pieces if p[:1] == " " and p[1:].isalpha()])
        # White space at a piece's edge could join with the mark.
        plain = [p for p in pieces if p not in found and self.mark.strip(" ") not in p and (core := p[p[:1] == " ":]) and core == core.strip()]
        for group, ids in self._grouped(plain, self.mark):
            data, ends = ids.tobytes(), [*(4 * np.flatnonzero(ids == self.mark_id)).tolist(), 4 * len(ids)]
            found.update(zip(group, [data[a:b] for a, b in zip([0, *[e + 4 for e in ends]], ends, strict=False)], strict=True))
        rest = [p for p in pieces if p not in found]
        found.update(zip(rest, self._encode(rest), strict=True))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, concatenated as unsigned 32-bit integers."""
        if len(self.cache) > CACHE_PIECES:
            self.cache.clear()
        cache = self.cache
        special = self.special
        pieces = [None if "  " in t or t[:1] == " " or t[-1:] == " " or "\0" in t or any(s in t for s in special) else t.replace(" ", "\0 ").split("\0")
                  for t in texts]
        new: set[str] = set()
        for p in pieces:
            if p is not None:
                new.update(set(p).difference(cache))
        # A mark after a letter is a token of its own, so the word before it is looked up without it.
        marked = [w for w in new if w[-1:] in MARKS and ends_in_letter(w[:-1])]
        words = {w[:-1] for w in marked}.union(w[-1] for w in marked).difference(cache)
        fresh = list(new.difference(marked).union(words))
        ids = self._encode_pieces(fresh)
        whole = iter(self._encode([t for t, p in zip(texts, pieces, strict=True) if p is None]))
        cache.update(ids)
        ids.update((w, cache[w[:-1]] + cache[w[-1]]) for w in marked)
        cache.update(ids)
        out = [next(whole) if p is None else b"".join(map(cache.__getitem__, p)) for p in pieces]
        for w in ids:
            if len(w) > CACHE_LENGTH:
                del cache[w]
        return out
