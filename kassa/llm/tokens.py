"""Tokens of whole texts, with each distinct word tokenized once per worker.

Tokenizers that cut a text at white space and between letters and punctuation never join tokens
across these cuts. Most of what lies between two cuts is either one token of the vocabulary or a
word seen before. So the vocabulary strings that encode alone as one token are established once,
beforehand, and looked up; the merge rules run only for the rest, once for each distinct word.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterable
from functools import lru_cache
from struct import pack
from typing import Any, NamedTuple

from tokenizers import Tokenizer, pre_tokenizers

#: Bytes of words and their tokens that a worker remembers at most; beyond it, the memory starts afresh.
REMEMBERED = 200_000_000
#: What Python needs for an entry beside its content, and the longest chunk that is worth remembering.
ENTRY, LONGEST = 200, 200
#: The cuts that the shortcut relies on: contractions, runs of letters, single digits, runs of other characters.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same cuts for a chunk of lower-case ASCII characters.
ASCII_CUTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
#: Letters below this one keep their class and composed form in all versions of Unicode.
LATIN_END = "ɐ"


class Vocabulary(NamedTuple):
    """A tokenizer file's JSON, and the pre-tokens that are one token each. Both are as large as the
    vocabulary, whatever the texts, so they can be sent to every task."""

    spec: str
    whole: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a tokenizer file and proves for each of its strings whether it encodes alone as one token."""
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    model = Tokenizer.from_str(spec).model
    end = json.loads(spec)["model"].get("end_of_word_suffix") or ""
    words = (text.removesuffix(end) for text in json.loads(spec)["model"]["vocab"] if text.endswith(end))
    return Vocabulary(spec, {w: ids[0].id for w in words if w and len(ids := model.tokenize(w)) == 1})


def cuts_at_white_space(spec: str) -> bool:
    """Whether a text's tokens are those of its white-space separated chunks, cut at `CUTS`."""
    parts = json.loads(spec)
    lowers = {"type": "Lowercase"} in ((parts["normalizer"] or {}).get("normalizers") or [])
    first = ((parts["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
    return lowers and first.get("pattern") == {"Regex": CUTS} and first.get("behavior") == "Removed"


class ChunkTokens(dict):
    """Maps a chunk of UTF-8 bytes to what `made` makes of its token ids."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_str(vocabulary.spec)
        self.model = self.tokenizer.model
        self.by_chunk = cuts_at_white_space(vocabulary.spec)
        self.added = [token["content"] for token in json.loads(vocabulary.spec).get("added_tokens") or []]
        self.used = 0
        self.whole = {word: self.made([i]) for word, i in vocabulary.whole.items()}
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {i: to_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(ord(LATIN_END))}

    def made(self, ids: list[int]) -> Any:
        raise NotImplementedError

    def joined(self, parts: Iterable[Any]) -> Any:
        raise NotImplementedError

    def of_text(self, text: str | None) -> Any:
        if not self.by_chunk:
            return self.encoded(text or "")
        return self.joined(map(self.__getitem__, (text or "").encode().split()))

    def encoded(self, text: str) -> Any:
        return self.made(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, chunk: bytes) -> Any:
        text = chunk.decode()
        word = text.rstrip(string.punctuation)
        plain = word.lower()
        if word and not (word.isalpha() and plain.isalpha() and max(word + plain) < LATIN_END):
            found = self.cut(text)
        elif word and plain != text:  # with capitals or punctuation: the same word without them is known or will be
            found = self[plain.encode()]
            if len(word) < len(text):
                found += self[text[len(word):].encode()]
        else:
            found = self.one_run(text.translate(self.byte_letters))
        if len(chunk) <= LONGEST:
            size = ENTRY + 5 * len(chunk)  # at most one token of four bytes for each byte
            if self.used + size > REMEMBERED:
                self.clear()
                self.used = 0
            self[chunk] = found
            self.used += size
        return found

    def cut(self, text: str) -> Any:
        """A chunk of any characters, cut by the tokenizer's own rules; each part is looked up or merged."""
        if any(name in text for name in self.added):
            return self.encoded(text)
        if text.isascii():
            return self.joined(self.one_run(part.translate(self.byte_letters)) for part in ASCII_CUTS.findall(text.lower()))
        normal = self.tokenizer.normalizer.normalize_str(text)
        return self.joined(self.one_run(letters) for letters, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def one_run(self, letters: str) -> Any:
        """What lies between two cuts: a token of the vocabulary, or what the merge rules leave."""
        found = self.whole.get(letters)
        return self.made([token.id for token in self.model.tokenize(letters)]) if found is None else found


class ChunkIds(ChunkTokens):
    """Token ids as little-endian unsigned 32-bit integers."""

    def made(self, ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}I", *ids)

    def joined(self, parts: Iterable[bytes]) -> bytes:
        return b"".join(parts)


class ChunkCounts(ChunkTokens):
    """Numbers of tokens."""

    def made(self, ids: list[int]) -> int:
        return len(ids)

    def joined(self, parts: Iterable[int]) -> int:
        return sum(parts)


@lru_cache(maxsize=2)
def _kept(kind: type, spec: str) -> list:
    return []


def in_worker(kind: type, vocabulary: Vocabulary) -> Any:
    """A `ChunkIds` or `ChunkCounts` that later tasks of the same worker find again, with its memory."""
    kept = _kept(kind, vocabulary.spec)
    if not kept:
        kept.append(kind(vocabulary))
    return kept[0]
