"""Encoding whole texts with a tokenizer file, word by word, with the words' ids kept."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

#: Ids are kept as bytes of this type, so that those of many words join in one step.
ID_TYPE = np.dtype("<u4")


def sliced(texts: Iterable[str | None], most_chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """Consecutive texts in lists of about ``most_chars`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= most_chars:
            yield part
            part, size = [], 0
    if part:
        yield part


#: Texts or words in one call of the library, whose results take far more memory than the ids.
_ENCODED_AT_ONCE = 5_000
#: A space that can't be cut at: white space or nothing follows.
_SPACE_RUN = re.compile(r" (?=\s|$)")
#: A word of Latin letters and the full stop or comma behind it. (The dotted capital I isn't one letter in lower case.)
_MARKED_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+[.,]")


class TextEncoder:
    """The ids that the tokenizers library gives for whole texts, without added special tokens.

    No pre-token of the supported tokenizers reaches over a space into the next word. With ``spaces_kept``
    a space belongs to the word behind it, as in byte-level vocabularies; else white space
    has no tokens. Texts are therefore cut before each space that a word follows, and each distinct word is encoded
    once while it stays in memory. A text that holds a special token is encoded as a whole.
    """

    def __init__(self, path: str, spaces_kept: bool, most_words: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.prefix, self.most_words = " " if spaces_kept else "", most_words
        self.words: dict[str, bytes] = {}
        self.marks = dict(zip(".,", self.encode_whole([".", ","])))

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Ids from the library itself, as little-endian 32-bit integers."""
        return [array("I", e.ids).tobytes() for at in range(0, len(texts), _ENCODED_AT_ONCE)
                for e in self.tokenizer.encode_batch_fast(texts[at:at + _ENCODED_AT_ONCE], add_special_tokens=False)]

    def _parts(self, text: str) -> list[str]:
        """Words of the text, cut at spaces that a word follows."""
        words = text.split(" ")
        if self.prefix and _SPACE_RUN.search(text):
            parts = words[:1]
            for w in words[1:]:
                if w and not w[0].isspace():
                    parts.append(w)
                else:
                    parts[-1] += " " + w
            return parts
        return words

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty one."""
        out = []
        for part in sliced(texts):
            out += self._encode_slice(part)
        return out

    def _encode_slice(self, texts: list[str | None]) -> list[bytes]:
        whole = [i for i, t in enumerate(texts) if t and any(s in t for s in self.specials)]
        own = dict(zip(whole, self.encode_whole([texts[i] for i in whole])))
        parts = [None if i in own or not t else self._parts(t) for i, t in enumerate(texts)]
        if self.prefix:  # the first word has no space ahead
            firsts = [i for i, p in enumerate(parts) if p]
            heads = dict(zip(firsts, self.encode_whole([parts[i][0] for i in firsts])))
            for i in firsts:
                del parts[i][0]
        else:
            heads = {}
        missing = set().union(*filter(None, parts)).difference(self.words)
        if len(self.words) + len(missing) > self.most_words:
            self.words.clear()
            missing = set().union(*filter(None, parts))
        marked = [w for w in missing if _MARKED_WORD.fullmatch(w)]  # the mark is a pre-token of its own
        new = list(missing.difference(marked).union(w[:-1] for w in marked).difference(self.words))
        self.words.update(zip(new, self.encode_whole([self.prefix + w for w in new])))
        self.words.update((w, self.words[w[:-1]] + self.marks[w[-1]]) for w in marked)
        known = self.words.__getitem__
        return [own[i] if i in own else heads.get(i, b"") + b"".join(map(known, p or ())) for i, p in enumerate(parts)]
