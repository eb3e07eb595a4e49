"""Token ids of whole texts from a tokenizer file, with each distinct word encoded once per worker.

Only for tokenizers that never join characters across white space: the ids
of a text are then the ids of its words, one after another. Words are split
at the ASCII blanks alone; any other space stays inside a word, where the
tokenizer treats it as it always does.

Words of plain characters are split further, into the tokenizer's own
pre-tokens: runs of letters, single digits and runs of other characters. All
texts of a call are split and looked up together, by 64-bit hashes.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np

from ledgerforge.llm.text import BLANK, LOWER, SpanHash

#: Words and pre-tokens a worker keeps in memory with their ids, some 50 bytes each. Fewer cost time, as words are encoded again.
WORDS_KEPT = 1_000_000
#: Cuts a text into parts: up to a million bytes, and what is longer after blanks. Only a longer word exceeds that.
PARTS = re.compile(rb"(?s).{1,1000000}\Z|.{0,999999}[\t-\r ]|[^\t-\r ]+")

SPACE, LETTER, DIGIT, OTHER, WHOLE = range(5)
#: The kind of each byte. WHOLE marks those whose words the tokenizer gets whole: apostrophes (contractions), "<" (begins special
#: tokens), control characters, and characters beyond the accented letters up to U+017F, which normal forms may change.
KINDS = np.full(256, WHOLE, np.uint8)
KINDS[33:127] = OTHER
KINDS[[39, 60]] = WHOLE
KINDS[48:58] = DIGIT
KINDS[65:91] = KINDS[97:123] = KINDS[0x80:0xC0] = KINDS[0xC3:0xC6] = LETTER
KINDS[BLANK] = SPACE


def word_tokenizer(folder: str | None = None) -> str:
    """The path of the word-based tokenizer in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=1)
def worker_tokenizer(path: str):
    """The tokenizer of a file, loaded once per Python worker."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def kinds_of(data: np.ndarray) -> np.ndarray:
    """The kind of each byte of a text between blanks; all bytes of a word are WHOLE if one is."""
    kinds = KINDS[data]
    whole = kinds == WHOLE
    lead, follow = data[:-1], data[1:]
    whole[:-1] |= (lead == 0xC3) & ((follow == 0x97) | (follow == 0xB7)) | (lead == 0xC4) & (follow == 0xB0)  # the signs × and ÷, and İ
    at = np.flatnonzero(whole)
    if len(at):
        blanks = np.flatnonzero(kinds == SPACE)
        word = np.unique(np.searchsorted(blanks, at))
        edges = np.zeros(len(data), np.int8)
        edges[blanks[word - 1] + 1] = 1
        edges[blanks[word]] -= 1
        kinds[np.cumsum(edges, dtype=np.int8) > 0] = WHOLE
    return kinds


class Units(NamedTuple):
    """``data[start[i]:end[i]]`` is a pre-token, or a word that the tokenizer gets whole."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    whole: np.ndarray


def units_of(data: np.ndarray) -> Units:
    """The units of a text between blanks, with A to Z in lower case where the tokenizer would do the same."""
    kinds = kinds_of(data)
    edge, digit, solid = kinds[1:] != kinds[:-1], kinds == DIGIT, kinds != SPACE
    start = np.flatnonzero((edge | digit[1:]) & solid[1:]) + 1
    end = np.flatnonzero((edge | digit[:-1]) & solid[:-1]) + 1
    return Units(np.where(kinds == LETTER, LOWER[data], data), start, end, kinds[start] == WHOLE)


class WordIds:
    """Finds the token ids of texts, and remembers those of their units."""

    def __init__(self, path: str, most: int = WORDS_KEPT):
        """``most``: units kept in memory at a time."""
        self.tokenizer, self.most = worker_tokenizer(path), most
        self.model, self.spelling = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.forget()

    def forget(self) -> None:
        """``ids[end[i] - size[i]:end[i]]`` are the ids of the unit with the hash ``keys[i]``; hashes ascend."""
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.end, self.size = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def pre_token(self, unit: str) -> list[int]:
        """The ids of a pre-token, straight from the tokenizer's model."""
        spelled = unit if unit.isascii() else self.spelling.pre_tokenize_str(unit.lower())[0][0]
        return [token.id for token in self.model.tokenize(spelled)]

    def learn(self, keys: np.ndarray, units: list[str], whole: list[bool]) -> None:
        """Adds new units by their hashes."""
        words = [unit for unit, alone in zip(units, whole, strict=True) if alone]
        encoded = iter(self.tokenizer.encode_batch_fast(words, add_special_tokens=False))
        found = [next(encoded).ids if alone else self.pre_token(unit) for unit, alone in zip(units, whole, strict=True)]
        size = np.fromiter(map(len, found), np.int32, len(found))
        end = len(self.ids) + np.cumsum(size, dtype=np.int64)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), "<u4"))
        place = np.searchsorted(self.keys, keys)
        self.keys, self.end, self.size = np.insert(self.keys, place, keys), np.insert(self.end, place, end), np.insert(self.size, place, size)

    def of(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each whole text as little-endian 32-bit numbers."""
        if len(texts) == 1 and len(parts := PARTS.findall(texts[0])) > 1:
            return [b"".join(self.of([part])[0] for part in parts)]
        data, start, end, whole = units_of(np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8))
        keys, first, which = np.unique(SpanHash(data)(start, end), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.most:
            self.forget()
        new = np.flatnonzero(np.searchsorted(self.keys, keys) == np.searchsorted(self.keys, keys, "right"))
        if len(new):
            body, at = data.tobytes(), first[new]
            units = [body[lo:hi].decode() for lo, hi in zip(start[at].tolist(), end[at].tolist(), strict=True)]
            self.learn(keys[new], units, whole[at].tolist())
        place = np.searchsorted(self.keys, keys)[which]
        size = self.size[place]
        total = np.append(0, np.cumsum(size, dtype=np.int64))
        ids = self.ids[np.repeat(self.end[place] - total[1:], size) + np.arange(total[-1])]
        ends = np.cumsum([len(text) + 1 for text in texts])
        cuts = np.append(0, total[np.searchsorted(start, ends)]).tolist()
        return [ids[lo:hi].tobytes() for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def worker_ids(path: str, most: int = WORDS_KEPT) -> WordIds:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return WordIds(path, most)
