"""Byte-pair encoding and decoding of whole texts.

A vocabulary file in the JSON format of the tokenizers library says how a text
is normalised and split into words, and in which order neighbouring parts of a
word are merged.  A short word is kept as an array of its part boundaries with, for every inner boundary,
the rank of merging the parts beside it.  The lowest rank is looked up by
scanning the array; that boundary goes and the ranks next to it are renewed,
until no neighbours can be merged.  All new words of a batch take these steps
side by side.  Long words follow the same order with a heap, as scanning them
again and again takes too long.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from flowfit.llm.common import short_batches

SHORT = 100
NEVER = 1 << 60
CACHED_WORDS = 500_000
# Up to here, Python and the tokenizers library agree on what letters and digits are.
COMMON = regex.compile("[\0-ԯ]*")
# How byte-level vocabularies without a pattern of their own split texts.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself
    if it can be printed, or else the next one from U+0100 on."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printed else next(others)) for b in range(256)]


class Merges:
    """The merges of a vocabulary, applied to many short words side by side."""

    def __init__(self, ids: dict[str, int], ranks: dict[tuple[str, str], int]):
        pairs = np.array([(ids[a], ids[b], ids[a + b], rank) for (a, b), rank in ranks.items()], np.int64).reshape(-1, 4)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], NEVER), np.append(pairs[order, 3], NEVER)
        self.made = dict(zip(pairs[:, 3].tolist(), pairs[:, 2].tolist()))
        self.made = np.array([self.made.get(k, -1) for k in range(max(self.made, default=0) + 1)])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def __call__(self, letters: np.ndarray, sizes: np.ndarray) -> list[tuple[int, ...]]:
        """Ids of every word's parts after all merges.  ``letters`` holds the
        letters' ids of all words, one after the other, and ``sizes`` how many
        each word has.

        Words that have equally many parts form the rows of ``parts`` (the part
        that starts at each boundary) and ``near`` (the rank of merging it with
        the next).  Each step takes one boundary from every row, so the rows
        then join the words that had one part less from the start.
        """
        merged: list[tuple[int, ...]] = [()] * len(sizes)
        starts = np.cumsum(sizes) - sizes
        longest = int(sizes.max(initial=0))
        word, parts, near = np.empty(0, np.int64), np.empty((0, longest), np.int64), np.empty((0, max(longest - 1, 0)), np.int64)
        for size in range(longest, 0, -1):
            new = np.flatnonzero(sizes == size)
            fresh = letters[starts[new, None] + np.arange(size)]
            word, parts = np.concatenate([word, new]), np.concatenate([parts, fresh])
            near = np.concatenate([near, self.rank(fresh[:, :-1], fresh[:, 1:])])
            row = np.arange(len(word))
            k = near.argmin(1) if size > 1 else row * 0
            lowest = near[row, k] if size > 1 else row * 0 + NEVER
            for w, ids in zip(word[lowest == NEVER].tolist(), parts[lowest == NEVER].tolist()):
                merged[w] = tuple(ids)
            if size == 1:
                break
            going = lowest < NEVER
            word, parts, near, k, row = word[going], parts[going], near[going], k[going], row[:going.sum()]
            parts[row, k] = self.made[lowest[going]]
            parts = parts[np.arange(size) != k[:, None] + 1].reshape(len(word), size - 1)
            near = near[np.arange(size - 1) != k[:, None]].reshape(len(word), size - 2)
            for side in (k - 1, k):
                r = np.flatnonzero((side >= 0) & (side < size - 2))
                near[r, side[r]] = self.rank(parts[r, side[r]], parts[r, side[r] + 1])
        return merged


def merge_long(text: str, bounds: list[int], ranks: dict[tuple[str, str], int]) -> list[str]:
    """The parts of one word of any length after the same merges.  ``text``
    between two successive ``bounds`` is one part; ``ranks`` orders the pairs
    that may be merged."""
    after = dict(zip(bounds, bounds[1:]))
    before = dict(zip(bounds[1:], bounds))

    def pair(b: int) -> tuple[int, int, int, int] | None:
        """Rank of merging the parts on both sides of ``b``, and where they are."""
        if b not in before or b not in after:
            return None
        a, c = before[b], after[b]
        found = ranks.get((text[a:b], text[b:c]))
        return None if found is None else (found, a, b, c)

    queue = [p for p in map(pair, bounds) if p]
    heapify(queue)
    while queue:
        _, a, b, c = heappop(queue)
        if before.get(b) != a or after.get(b) != c:
            continue  # one of the parts has been merged since
        after[a], before[c] = c, a
        del before[b], after[b]
        for changed in (a, c):
            if found := pair(changed):
                heappush(queue, found)
    return [text[a:after[a]] for a in sorted(after)]


class Coder:
    """Encodes and decodes texts as ``Tokenizer.encode`` and ``decode`` of the
    tokenizers library do, without adding special tokens, truncation or padding.

    ``definition`` is the content of a vocabulary file.  With
    ``special_as_text``, special tokens written in a text are ordinary text;
    otherwise they become those tokens.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        parts = json.loads(definition)
        model, added = parts["model"], parts["added_tokens"]
        if model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "byte_fallback", "ignore_merges", "unk_token")):
            raise ValueError("not a plain byte-pair vocabulary")
        self.ids = model["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): k for k, (a, b) in enumerate(pairs)}
        self.end = model["end_of_word_suffix"] or ""
        self.tokens = {i: t for t, i in self.ids.items()} | {t["id"]: t["content"] for t in added}
        self.special = {} if special_as_text else {t["content"]: t["id"] for t in added}
        self.letters = byte_letters()
        self.bytes = {letter: b for b, letter in enumerate(self.letters)}
        self.byte_level = (parts["decoder"] or {}).get("type") == "ByteLevel"
        self.library = Tokenizer.from_str(definition)
        split = parts["pre_tokenizer"].get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex", BYTE_LEVEL)
        self.words = regex.compile(split)
        self.steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
        self.merges = Merges(self.ids, self.ranks)
        # The id of each byte's letter within and at the end of a word.
        self.inner, self.last = (np.array([self.ids[letter + end] for letter in self.letters]) for end in ("", self.end))
        self._forget()

    def _forget(self) -> None:
        """Start anew with the special tokens, which are known by their id."""
        self.known: dict[str | int, tuple[int, ...]] = {i: (i,) for i in self.special.values()}

    def _split(self, text: str) -> list[str]:
        """Words of a text without special tokens."""
        if not COMMON.fullmatch(text):
            if self.library.normalizer:
                text = self.library.normalizer.normalize_str(text)
            return [bytes(map(self.bytes.__getitem__, letters)).decode()
                    for letters, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]
        if "NFC" in self.steps:
            text = unicodedata.normalize("NFC", text)
        if "Lowercase" in self.steps:
            text = text.replace("Σ", "σ").lower()  # lower() alone knows a final sigma
        return self.words.findall(text)

    def _words(self, text: str) -> list[str | int]:
        """Words of a text, and the ids of special tokens in it."""
        if not any(s in text for s in self.special):
            return self._split(text)
        pieces = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        return [w for p in pieces for w in ([self.special[p]] if p in self.special else self._split(p))]

    def _learn(self, words: set[str]) -> None:
        """Add the ids of ``words`` to the known ones."""
        short = []
        for word in words:
            spelled = word.encode()
            if len(spelled) <= SHORT:
                short.append((word, spelled))
                continue
            text, bounds = "".join(map(self.letters.__getitem__, spelled)) + self.end, list(range(len(spelled) + 1))
            bounds[-1] = len(text)
            self.known[word] = tuple(map(self.ids.__getitem__, merge_long(text, bounds, self.ranks)))
        if short:
            words, spelled = zip(*short)
            sizes = np.fromiter(map(len, spelled), np.int64)
            values = np.frombuffer(b"".join(spelled), np.uint8)
            letters, ends = self.inner[values], np.cumsum(sizes) - 1
            letters[ends] = self.last[values[ends]]
            self.known.update(zip(words, self.merges(letters, sizes)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of every text."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        split, known = list(map(self._words, texts)), self.known
        self._learn({w for words in split for w in words if w not in known})
        return [list(chain.from_iterable(map(known.__getitem__, words))) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: exactly the encoded one for byte-level
        vocabularies, and tokens with a space between them for others."""
        tokens = map(self.tokens.__getitem__, ids)
        if not self.byte_level:
            return " ".join(tokens)
        return bytes(map(self.bytes.__getitem__, "".join(tokens))).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _coder(definition: str) -> Coder:
    """One coder for all tasks that a worker runs one after the other."""
    return Coder(definition)


def coded_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, the token ``ids`` of the whole text and the text ``decoded``
    from them, for every row of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is the path of a vocabulary file on this machine, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names; its content
    is sent to the tasks.  Null texts count as empty, and an empty text has no
    ids.  Every row is coded by itself, so repeated rows and ids, and other
    columns of ``docs``, don't matter.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(definition.value)

        for batch in batches:
            for part in short_batches(batch):
                ids = coder.encode([t or "" for t in part.column("text").to_pylist()])
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends, np.fromiter(chain.from_iterable(ids), np.int32)),
                     pa.array(map(coder.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(code, f"doc_id {id_type}, ids array<int>, decoded string")
