"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut a text at certain bytes.  The places where both cut are
found by intersecting the sets of their cumulative ends; dictionaries from end
to index then slice the two lists of ids into groups that cover the same
bytes.  Within a group, tokens whose bytes overlap are linked.  How often two
ids are linked in the whole corpus says which ids correspond best.

No token of either kind goes on after a single space that follows a word.
Texts are therefore cut there, and a worker aligns equal stretches once.  Links
depend on the groups alone, and groups repeat even more: the corpus's distinct
groups are counted, and each is expanded into its links once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowfit.llm.bpe import byte_letters
from flowfit.llm.common import saved, short_batches, written

STRETCH = re.compile(r"(?<=\S) (?=\S)")
CACHED_STRETCHES = 300_000
STRETCHES_AT_ONCE = 5_000  # the tokenizers take some hundred bytes of memory for each letter of a text
BROADCAST_GROUPS = 1_000_000
SIZES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def common_groups(lengths_a: list[int], lengths_b: list[int]) -> Iterator[tuple[int, int, int]]:
    """Every place where tokens of both lists end, in bytes, and how many
    tokens of each list lie before it.  ``lengths_a`` and ``lengths_b`` are the
    tokens' lengths in bytes."""
    at_a = dict(zip(accumulate(lengths_a), count(1)))
    at_b = dict(zip(accumulate(lengths_b), count(1)))
    for end in sorted(at_a.keys() & at_b.keys()):
        yield end, at_a[end], at_b[end]


def links(lengths_a: list[int], lengths_b: list[int]) -> Iterator[tuple[int, int]]:
    """Index pairs of tokens that overlap, within one group."""
    a, b, end_a, end_b = 0, 0, lengths_a[0], lengths_b[0]
    yield a, b
    while a + 1 < len(lengths_a) or b + 1 < len(lengths_b):
        if end_a < end_b:
            a += 1
            end_a += lengths_a[a]
        else:
            b += 1
            end_b += lengths_b[b]
        yield a, b


class Aligner:
    """Aligns texts; equal stretches of them only once."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.a, self.b = Tokenizer.from_str(byte_vocabulary), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        value = {letter: b for b, letter in enumerate(byte_letters())}
        # special tokens aren't spelled in byte letters, and never come from a text
        self.bytes_a = [bytes(value.get(c, 0) for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        piece = self.b.id_to_piece
        self.bytes_b = [bytes([int(piece(i)[3:5], 16)]) if self.b.is_byte(i) else piece(i).replace("▁", " ").encode()
                        for i in range(self.b.vocab_size())]
        self.known: dict[str, str | None] = {}

    def groups(self, texts: list[str | None]) -> list[str]:
        """The groups of each text, such as ``11,12|7;13|8,9``; empty if its
        tokens don't spell it."""
        if len(self.known) > CACHED_STRETCHES:
            self.known.clear()
        stretches = [STRETCH.split(t) if t else [] for t in texts]
        new = {s for own in stretches for s in own if s not in self.known}
        # Only the first and the last stretch of a text can have more space around them.
        plain = [s for s in new if s == s.strip()]
        for start in range(0, len(plain), STRETCHES_AT_ONCE):
            self._add(plain[start:start + STRETCHES_AT_ONCE])
        for stretch in new:
            if stretch not in self.known:
                self._add([stretch])
        found = [[self.known[s] for s in own] for own in stretches]
        return ["" if None in own else ";".join(own) for own in found]

    def _add(self, stretches: list[str]) -> None:
        """Align ``stretches`` as one text."""
        text = " ".join(stretches)
        ids_a = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        ids_b = self.b.encode(text)
        spelled_a, spelled_b = [self.bytes_a[i] for i in ids_a], [self.bytes_b[i] for i in ids_b]
        if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            if len(stretches) == 1:
                self.known[text] = None
                return
            half = len(stretches) // 2  # look for those that aren't spelled exactly
            self._add(stretches[:half])
            self._add(stretches[half:])
            return
        aligned = common_groups(list(map(len, spelled_a)), list(map(len, spelled_b)))
        text_a, text_b = list(map(str, ids_a)), list(map(str, ids_b))
        last = a = b = 0
        for stretch in stretches:
            last += 1 + len(stretch.encode())
            shown = []
            for end, next_a, next_b in aligned:
                shown.append(f"{','.join(text_a[a:next_a])}|{','.join(text_b[b:next_b])}")
                a, b = next_a, next_b
                if end == last:
                    break
            self.known[stretch] = ";".join(shown)

    def links(self, group: str) -> list[tuple[int, int]]:
        """The linked ids of a group."""
        a, b = ([*map(int, side.split(","))] for side in group.split("|"))
        return [(a[i], b[k]) for i, k in links([len(self.bytes_a[i]) for i in a], [len(self.bytes_b[k]) for k in b])]


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks that a worker runs one after the other."""
    return Aligner(byte_vocabulary, piece_model)


def _group_scores(groups: DataFrame, files) -> DataFrame:
    """SIZES of every distinct ``group``; ``n`` says how often each occurs."""
    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(*files.value)
        for pdf in batches:
            rows = [(g, n, a, b) for g, n in zip(pdf["group"], pdf["n"]) for a, b in aligner.links(g)]
            yield pd.DataFrame(rows, columns=["group", "n", "a", "b"])

    linked_ids = saved(groups.mapInPandas(linked, "group string, n long, a int, b int"))
    pairs = linked_ids.groupBy("a", "b").agg(F.sum("n").alias("times"))
    most = pairs.groupBy("b").agg(F.max("times").alias("most"))
    tokens = lambda side: F.size(F.split(F.split("group", r"\|")[side], ",")).cast("long")
    return (linked_ids.join(pairs.join(most, "b"), ["a", "b"]).groupBy("group")
            .agg(F.count(F.lit(1)).alias("n_links"), F.count_if(F.col("times") == F.col("most")).alias("n_best"),
                 F.sum("times").alias("count_sum"))
            .select("group", tokens(0).alias("n_a"), tokens(1).alias("n_b"), F.lit(1).cast("long").alias("n_groups"),
                    "n_links", "n_best", "count_sum"))


def group_table(scores: pd.DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Sorted hashes of the groups, and SIZES of each: a third of the memory
    that a dictionary of the groups takes in every worker.  Hashes are enough
    as every group that will be looked up is here; None if two of them agree."""
    hashes = hash_array(scores["group"].to_numpy(object), categorize=False)
    order = np.argsort(hashes)
    hashes = hashes[order]
    return None if (hashes[1:] == hashes[:-1]).any() else (hashes, scores[SIZES].to_numpy(np.int64)[order])


def aligned_texts(docs: DataFrame, byte_vocabulary: str | None = None, piece_model: str | None = None,
                  broadcast_groups: int = BROADCAST_GROUPS) -> DataFrame:
    """Alignment of a byte-level BPE (A) and a SentencePiece model (B) for
    every row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links of a
    B id with the A id that it is linked with most often in all of ``docs``,
    ties included), count_sum (how often each link's ids are linked in all of
    ``docs``, summed) and groups, such as ``11,12|7;13|8,9``: the ids of A and
    of B in each group.  Null and empty texts, and those that the tokens of A
    or B don't spell exactly, have no tokens: zeros and an empty ``groups``.
    Repeated rows count and are returned each.

    The paths are files on this machine, by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.  Up to
    ``broadcast_groups`` distinct groups are sent to all tasks, and more are
    joined.
    """
    folder, context = os.environ.get("TOKENIZER_DIR", ""), docs.sparkSession.sparkContext
    with open(byte_vocabulary or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(piece_model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        files = context.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for part in short_batches(batch):
                groups = pa.array(aligner.groups(part.column("text").to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), groups], ["doc_id", "groups"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    aligned = written(docs.select("doc_id", "text").mapInArrow(align, f"doc_id {id_type}, groups string"))
    each = F.explode(F.split("groups", ";")).alias("group")
    scores = saved(_group_scores(aligned.where("groups != ''").select(each).groupBy("group").agg(
        F.count(F.lit(1)).alias("n")), files))
    table = group_table(scores.toPandas()) if scores.count() <= broadcast_groups else None
    if table is None:
        rows = saved(aligned.withColumn("row", F.monotonically_increasing_id()))
        sums = rows.select("row", each).join(scores, "group").groupBy("row").agg(*[F.sum(c).alias(c) for c in SIZES])
        return rows.join(sums, "row", "left").fillna(0, SIZES).select("doc_id", *SIZES, "groups")

    shared = context.broadcast(table)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _aligner.cache_clear()  # its memory is of more use here
        hashes, sizes = shared.value
        for batch in batches:
            for part in short_batches(batch, "groups"):
                found = [own.split(";") if own else [] for own in part.column("groups").to_pylist()]
                at = np.searchsorted(hashes, hash_array(np.array([*chain(*found)], object), categorize=False))
                upto = np.vstack([np.zeros((1, len(SIZES)), np.int64), sizes[at].cumsum(0)])
                ends = np.cumsum([0, *map(len, found)])
                totals = upto[ends[1:]] - upto[ends[:-1]]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, totals.T.copy()), part.column("groups")],
                                                 ["doc_id", *SIZES, "groups"])

    return aligned.mapInArrow(total, f"doc_id {id_type}, {', '.join(f'{c} long' for c in SIZES)}, groups string")
