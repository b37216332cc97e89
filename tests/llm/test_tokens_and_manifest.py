"""Tokenizing, aligning and proving texts against plain versions and the
libraries' own results."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowfit.llm import alignment, bpe, manifest
from tests.llm.conftest import ODD, prose

TEXTS = [*(t for _, t in ODD), prose("de", 200, 1), "It's 12 o'clock  , isn't it?\n\n Yes\t!", "ΑΣ ΟΔΟΣ Σ", "日本語 ٣ ½ ՘ á",
         "a<|endoftext|>b <|startoftext|> <s></s>", "x" * 5_000 + "lyrics" * 50, " two  spaces ", "a ▁ b", "é   z",
         "<0x0A> \x00 \x85"]


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_are_coded_as_by_the_library(docs_of, name):
    known = library(name)
    rows = list(enumerate(TEXTS))
    got = bpe.coded_texts(docs_of(rows), os.path.join(os.environ["TOKENIZER_DIR"], name)).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = known.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == known.decode(ids, skip_special_tokens=False)
        if name.startswith("byte") and "<|endoftext|>" not in (TEXTS[r.doc_id] or ""):
            assert r.decoded == (TEXTS[r.doc_id] or "")
    assert bpe.coded_texts(docs_of([])).count() == 0


def test_short_and_long_words_merge_in_the_same_order():
    ranks = {(a, b): k for k, (a, b) in enumerate([("a", "b"), ("b", "a"), ("ab", "ab"), ("a", "a"), ("b", "ab"), ("abab", "a")])}
    ids = {token: k for k, token in enumerate(sorted({"a", "b", *(a + b for a, b in ranks)}))}
    words = [f"{n:b}".replace("0", "a").replace("1", "b") for n in range(2 ** 10)]
    letters, sizes = np.array([ids[c] for w in words for c in w]), np.array(list(map(len, words)))
    expected = [tuple(ids[p] for p in bpe.merge_long(w, list(range(len(w) + 1)), ranks)) for w in words]
    assert bpe.Merges(ids, ranks)(letters, sizes) == expected


def _aligned(text, a, b):
    """Brute force: groups and links from the bytes of both tokenizers."""
    letters = bpe.byte_letters()
    if not text:
        return None
    ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
    spelled = [[bytes(letters.index(c) for c in a.id_to_token(i)) for i in ids[0]],
               [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                for i in ids[1]]]
    if any(b"".join(s) != (" " + text).encode() for s in spelled):
        return None
    owner = [[k for k, s in enumerate(side) for _ in s] for side in spelled]
    links = sorted(set(zip(*owner)))
    cuts = [{n for n in range(1, len(o) + 1) if n == len(o) or o[n] != o[n - 1]} for o in owner]
    groups, start = [], 0
    for end in sorted(cuts[0] & cuts[1]):
        part = [",".join(str(i[k]) for k in dict.fromkeys(o[start:end])) for i, o in zip(ids, owner)]
        groups.append("|".join(part))
        start = end
    return ids, groups, [(ids[0][i], ids[1][k]) for i, k in links]


@pytest.mark.parametrize("broadcast_groups", [10_000, 40])
def test_alignment_equals_brute_force(docs_of, broadcast_groups):
    a, b = library("byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    a.encode_special_tokens = True
    texts = [t for t in TEXTS if len(t or "") < 1_000]
    expected = [_aligned(t, a, b) for t in texts]
    assert sum(e is None for e in expected) >= 4
    counts = Counter(link for e in expected if e for link in e[2])
    most = defaultdict(int)
    for (_, to), n in counts.items():
        most[to] = max(most[to], n)
    got = {r.doc_id: r for r in alignment.aligned_texts(docs_of(list(enumerate(texts))), broadcast_groups=broadcast_groups).collect()}
    for k, e in enumerate(expected):
        ids, groups, links = e or (([], []), [], [])
        assert tuple(got[k]) == (k, len(ids[0]), len(ids[1]), len(groups), len(links),
                                 sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
    assert alignment.aligned_texts(docs_of([])).count() == 0


def test_scores_of_groups_take_little_memory():
    scores = pd.DataFrame({"group": [f"{n},{n + 1}|{n}" for n in range(10_000)], **{c: range(10_000) for c in alignment.SIZES}})
    hashes, sizes = alignment.group_table(scores)
    assert hashes.nbytes + sizes.nbytes <= 56 * len(scores)
    assert (np.diff(hashes.astype(object)) > 0).all() and sorted(sizes[:, 0]) == list(range(10_000))


def test_groups_with_equal_hashes_are_joined(docs_of, monkeypatch):
    docs = docs_of([(1, "one two two"), (2, None), (3, "three, two")])
    usual = sorted(alignment.aligned_texts(docs).collect())
    monkeypatch.setattr(alignment, "hash_array", lambda groups, categorize: np.zeros(len(groups), np.uint64))
    assert sorted(alignment.aligned_texts(docs).collect()) == usual


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, arity):
    """Root, and for every leaf its joined siblings on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + arity] for k in range(0, len(nodes), arity)]
        for leaf, place in enumerate(at):
            run = runs[place // arity]
            paths[leaf].append("".join(d for k, d in enumerate(run) if k != place % arity))
        nodes, at = [_sha(*run) for run in runs], [p // arity for p in at]
    return nodes[0], paths


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_a_plain_tree(spark, arity):
    rows = [(k, "de" if k % 3 else None, f"text {k}") for k in range(23)] + [(5, "é", None), (None, "z", "x"), (3, None, "text 3")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", F.lit("clash"))
    digest = manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    wrong = manifest.row_digest(F.col("doc_id"), F.col("lang"), F.lit("changed"))
    got = manifest.dataset_manifest(table, "lang", "doc_id", digest, {"wrong": wrong}, arity)
    fold = lambda leaf: manifest.folded(manifest.folded(F.col(leaf), F.col("place"), F.col("path"), arity),
                                        F.col("group_place"), F.col("group_path"), arity)
    got = got.withColumn("again", fold("leaf")).withColumn("other", fold("wrong")).collect()

    shown = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, _sha(*map(shown, row))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for *_, leaf in sorted(groups[g])], arity) for g in names}
    root, above = _tree([trees[g][0] for g in names], arity)
    expected = Counter((leaf, trees[g][0], root, *trees[g][1][k], *above[n])
                       for n, g in enumerate(names) for k, (*_, leaf) in enumerate(sorted(groups[g])))
    assert Counter((r.leaf, r.subroot, r.root, *r.path, *r.group_path) for r in got) == expected
    assert all(r.again == root != r.other for r in got)
    assert manifest.dataset_manifest(table.limit(0), "lang", "doc_id", digest).count() == 0
    lone = manifest.dataset_manifest(table.limit(1), "lang", "doc_id", digest).first()
    assert lone.leaf == lone.subroot == lone.root and not lone.path + lone.group_path
