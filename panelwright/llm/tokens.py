"""Byte-pair encoding of whole texts, fast enough for a corpus.

A text is split before single spaces, where no token of a byte-level vocabulary ever reaches
across, so what stands between two such places always gets the same ids. Words repeat, so their
ids are kept in a bounded table and the tokenizer itself mostly sees new ones. Texts in which one of the
vocabulary's added tokens is written out go to the tokenizer whole, as such a token has an id of its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
NEW_LINE = "\u010a"
#: How they write other bytes that have no sign of their own in Latin-1: numbered from 256, in order.
VISIBLE = {b: 256 + k for k, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
MARKS = {".", ",", "|"}
#: Latin, Greek and Cyrillic letters, on which all versions of Unicode agree, come before this one.
LETTERS_END = "\u0530"
LINE_END = re.compile(r"(?<=\S)\n(?=\S)")
#: All characters that count as blank.
BLANKS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
#: How many bytes of texts are encoded together.
SHARED_BYTES = 1_000_000
SPACE_BESIDE_BLANK = re.compile(r" \s|\s |^ | $")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, to be sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class Words(dict):
    """A table that computes the value of an unknown word by `encode`, and keeps it while there is room."""

    def __init__(self, encode: Callable[[str], bytes], remembered: int, longest: int):
        super().__init__()
        self.encode, self.remembered, self.longest = encode, remembered, longest

    def __missing__(self, word: str) -> bytes:
        found = self.encode(word)
        if len(self) < self.remembered and len(word) <= self.longest:
            self[word] = found
        return found


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, adding no special tokens to them.

    `vocabulary` is the JSON text of a byte-level tokenizer. At most `remembered` words are kept;
    further ones are encoded each time they occur, so the bound changes the speed and no result.
    """

    def __init__(self, vocabulary: str, remembered: int = 100_000, longest: int = 60):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.stands_alone = "|".join([f" [{BLANKS}]", f"[{BLANKS}] ", "^ ", " $", *map(re.escape, self.added)])
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = self.tokenizer.model.tokenize
        self.binary = [x.to_bytes(ID_BYTES, "little") for x in range(max(self.tokenizer.get_vocab().values(), default=-1) + 1)]
        #: Ids of what follows a space, and of single pieces without regard to where they stand.
        self.words = Words(self._spaced, remembered, longest)
        self.pieces = Words(self._merged, remembered, longest)

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; none for a null or empty one."""
        if not text:
            return b""
        if any(x in text for x in self.added):
            return b"".join([self.binary[x] for x in self.tokenizer.encode(text, add_special_tokens=False).ids])
        first, *rest = SINGLE_SPACE.split(text) if SPACE_BESIDE_BLANK.search(text) else text.split(" ")
        return self._split(first) + b"".join(map(self.words.__getitem__, rest))

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """`encode` of every text, with each different word looked up once for many texts.

        Texts are taken together up to `SHARED_BYTES`; a longer one stands alone.
        """
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        edges = [0, *(np.flatnonzero(np.diff(size // SHARED_BYTES)) + 1).tolist(), len(texts)]
        return [ids for a, b in pairwise(edges) for ids in self._encode_together(pc.fill_null(texts[a:b], ""))]

    def _encode_together(self, texts: pa.Array) -> list[bytes]:
        alone = pc.match_substring_regex(texts, self.stands_alone)
        split = pc.split_pattern(texts.filter(pc.invert(alone)), " ")
        edges = split.offsets.to_numpy()
        words = split.flatten()
        coded = words.dictionary_encode()
        ids = self._known(coded.dictionary.to_pylist())
        place = coded.indices.to_numpy().copy()
        # No space stands before a text's first word.
        place[edges[:-1]] = np.arange(len(ids), len(ids) + len(edges) - 1)
        ids += [self._split(x) for x in words.take(pa.array(edges[:-1])).to_pylist()]
        joined = pa.array(ids, pa.large_binary()).take(pa.array(place))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[edges].tolist() if len(joined) else []
        data = joined.buffers()[2]
        together = (data[a:b].to_pybytes() for a, b in pairwise(ends))
        return [self.encode(text.as_py()) if odd else next(together) for text, odd in zip(texts, alone.to_pylist(), strict=True)]

    def _known(self, words: list[str]) -> list[bytes]:
        """Ids of words behind a space. New ones of plain letters, by far the most, are merged right here."""
        known, merge, binary, room = self.words, self.merge, self.binary, self.words.remembered
        found = list(map(known.get, words))
        for k, ids in enumerate(found):
            if ids is None:
                word = words[k]
                if word.isascii() and word.isalpha():
                    found[k] = ids = b"".join([binary[x.id] for x in merge(SPACE + word)])
                    if len(known) < room and len(word) <= known.longest:
                        known[word] = ids
                else:
                    found[k] = known[word]
        return found

    def _spaced(self, word: str) -> bytes:
        return self._split(word, SPACE)

    def _split(self, text: str, lead: str = "") -> bytes:
        """Ids of what stands between two single spaces, behind `lead`; each line is split by itself."""
        first, *rest = LINE_END.split(text)
        ids = self._line(first, lead)
        return ids + b"".join([self.pieces[NEW_LINE] + self._line(x, "") for x in rest]) if rest else ids

    def _line(self, text: str, lead: str) -> bytes:
        """Plain letters, with or without a mark behind, are known to stay together."""
        mark = text[-1:] if text[-1:] in MARKS else ""
        letters = text[:-1] if mark else text
        if letters.isalpha() and max(letters) < LETTERS_END:
            if lead and mark:
                return self.words[letters] + self.pieces[mark]
            visible = letters if letters.isascii() else letters.encode().decode("latin-1").translate(VISIBLE)
            return self._merged(lead + visible) if lead else self.pieces[visible] + (self.pieces[mark] if mark else b"")
        return b"".join([self.pieces[x] for x, _ in self.split(" " + text if lead else text)])

    def _merged(self, piece: str) -> bytes:
        return b"".join([self.binary[x.id] for x in self.merge(piece)])


@cache
def shared_encoder(vocabulary: str) -> Encoder:
    """The encoder of this Python worker, so that tasks after its first one find most words known."""
    return Encoder(vocabulary)
