"""Fast splitting of texts for byte-level BPE vocabularies.

The library merges each match of a split pattern by itself, so equal matches
always give equal tokens. A worker therefore merges each distinct one once and
looks it up after that, and so do whole words with the blank before them.

Two things make that exact. Where no two white-space characters touch, a text
falls apart at its blanks, because no match runs on into a blank. And characters
that this process's expressions and the library's put into different classes,
mostly new ones, are found beforehand; texts with such characters, or with one
of the vocabulary's added tokens, are left to the library whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import regex

# Published split pattern of the vocabularies: each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 120_000
LONGEST_KNOWN = 48  # characters of a word that is remembered; longer ones hardly recur
_LAST_COMPARED = 0x32400  # no character is assigned beyond, but for tags and private use
_TOUCHING = re.compile(r"\s\s")
_MATCHES = regex.compile(PATTERN)


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 characters
    for themselves, the other bytes, in order, for those from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in shown]
    return [chr(b if b in shown else 256 + others.index(b)) for b in range(256)]


_WRITTEN = dict(enumerate(byte_characters()))


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """One tokenizer per worker process; tasks are the unit of parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, with what leaves a text to the library: the
    characters that are classed differently, and the added tokens."""

    definition: str
    unlike: str
    added: tuple[str, ...]


def _unlike_runs(definition: str, first: int, last: int) -> Iterator[tuple[int, int]]:
    """Runs of 16 characters that hold one which is split differently."""
    characters = [chr(c) for c in range(first, last) if not 0xD800 <= c < 0xE000]
    text = "".join(f"a{c}1{c}!{c} " for c in characters)
    spans = [s for _, s in load_tokenizer(definition).pre_tokenizer.pre_tokenize_str(text)]
    if spans != [m.span() for m in _MATCHES.finditer(text)]:
        if last - first <= 16:
            yield first, last - 1
        else:
            middle = (first + last) // 2
            yield from _unlike_runs(definition, first, middle)
            yield from _unlike_runs(definition, middle, last)


def vocabulary(definition: str) -> Vocabulary:
    """Compare the splitting of all characters once."""
    runs = [r for at in range(0, _LAST_COMPARED, 1024) for r in _unlike_runs(definition, at, at + 1024)]
    unlike = "".join(chr(c) for a, b in runs for c in range(a, b + 1))
    return Vocabulary(definition, unlike, tuple(t["content"] for t in json.loads(definition)["added_tokens"]))


class _Remembered(dict):
    """A table that works out a missing entry and keeps it while it is used.

    When ``limit`` entries have been added, they become the old generation;
    entries of the old one are taken over when they are asked for again, and
    the others go with the next change. So frequent words stay. As long ones are
    not kept, memory is bounded in bytes too.
    """

    def __init__(self, find: Callable, limit: int):
        super().__init__()
        self.find, self.limit, self.old = find, limit, {}

    def __missing__(self, key: str):
        value = self.old.get(key)
        if value is None:
            value = self.find(key)
        if len(key) > LONGEST_KNOWN:
            return value
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class TextSplitter:
    """Per worker: what the parts of texts encode to.

    ``of_ids`` turns the ids of one part into the value wanted, and ``joined``
    adds values up. ``known`` holds pre-tokens whose value needs no merging.
    """

    def __init__(self, vocab: Vocabulary, of_ids: Callable, joined: Callable[[Iterable], object],
                 known: dict | None = None):
        self.tokenizer = load_tokenizer(vocab.definition)
        self.unlike, self.added = frozenset(vocab.unlike), vocab.added
        self.ascii_alike = not any(map(str.isascii, vocab.unlike))
        self.of_ids, self.joined, self.known = of_ids, joined, known or {}
        self.words = _Remembered(self._word, KNOWN_WORDS)
        self.others = _Remembered(self._token, KNOWN_WORDS // 8)

    def _token(self, token: str):
        """One match of the split pattern."""
        value = self.known.get(token)
        if value is None:
            written = token.encode().decode("latin-1").translate(_WRITTEN)
            value = self.of_ids([t.id for t in self.tokenizer.model.tokenize(written)])
        return value

    def _word(self, word: str):
        """A word with the blank before it."""
        return self._token(" " + word) if word.isalpha() else self._merged(" " + word)

    def _match(self, match: str):
        """One match of the split pattern, remembered."""
        return self.words[match[1:]] if match[0] == " " and match[1:].isalpha() else self.others[match]

    def _merged(self, text: str):
        return self.joined(map(self._match, _MATCHES.findall(text)))

    def value(self, text: str):
        """The value of a whole text."""
        used = () if self.ascii_alike and text.isascii() else set(text)
        if (not self.unlike.isdisjoint(used) or max(used, default="") >= chr(_LAST_COMPARED)
                or any(a in text for a in self.added)):
            return self.of_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if _TOUCHING.search(text):
            return self._merged(text)
        first, *rest = text.split(" ")
        return self.joined([self._merged(first), *map(self.words.__getitem__, rest)])
