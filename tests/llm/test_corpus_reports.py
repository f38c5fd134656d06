"""Token counts, Merkle proofs and source comparison against plain Python over small tables with odd rows."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventlens.llm import merkle_manifest, source_divergence, token_counts

# Texts, languages and sources made up for these tests.
TEXTS = ["The cat sat on the mat.", "the CAT sat", "The cat sat on the mat.", None, "", " ", "  two  blanks  ", "line\nline\ttab \r\n",
         "▁under▁score", "été ÉTÉ été", "<s> <unk> </s> <0x0A>", "1234567890 12", "　wide ​none", "😀😀 😀", "a\x00b", "the cat " * 5_000, "x" * 30_000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, tree string, group_id int, rank int, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, ["en", "fr", None, ""][k % 4], ["a", "b", None][k // 4 % 3], None if k == 5 else k, "r", "t", 1, 2, "d")
            for k, text in enumerate(TEXTS * 3)]
    # rows 0 and 1 twice, and a row without an id
    return spark.createDataFrame(rows + rows[:2] + [(None, "no id, the cat", "en", "a", 3, None, None, None, None, None)], SCHEMA).repartition(5)


def test_token_counts_equal_the_library(spark, docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL)
    library = SentencePieceProcessor(model_file=path)
    counted = docs.select("text", token_counts.token_count(spark, "text", path).alias("n")).collect()
    assert len(counted) == docs.count()
    for row in counted:
        assert row.n == len(library.encode(row.text or "")), row.text
    assert docs.limit(0).select(token_counts.token_count(spark, "text", path)).isEmpty()


def test_only_proven_words_count_as_one_token():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL), "rb") as file:
        whole = token_counts.whole_tokens(file.read())
    assert {" the", " "} <= whole and " thecat" not in whole and not any(" " in word.lstrip(" ") for word in whole)


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of hashes, and for each leaf the hashes before and after its node at every level."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for path, k in zip(paths, at):
            path.append((leaves[k - 1], "") if k % 2 else ("", leaves[k + 1] if k + 1 < len(leaves) else ""))
        leaves, at = [digest("".join(leaves[k:k + 2])) for k in range(0, len(leaves), 2)], [k // 2 for k in at]
    return leaves[0], paths


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_a_plain_tree(docs, monkeypatch, levels):
    # with one level a step a block has 8 leaves, so the tree takes several rounds
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "DIGIT", 2 ** levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 8 ** levels)
    leaves = docs.withColumn("leaf", merkle_manifest.row_hash("doc_id", "lang", "text"))
    found = merkle_manifest.dataset_proofs(leaves).select(
        "row.doc_id", "row.lang", "row.text", "row.leaf", "subroot", "root", "path",
        merkle_manifest.path_hash(F.col("path")).alias("proof"), merkle_manifest.fold(F.col("leaf"), F.col("path")).alias("folded"),
        merkle_manifest.fold(F.lit("0" * 64), F.col("path")).alias("false")).collect()
    part = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = defaultdict(list)
    for row in docs.collect():
        groups[row.lang].append((row.doc_id is not None, row.doc_id or 0, digest(part(row.doc_id) + part(row.lang) + part(row.text))))
    trees = {lang: plain_tree([leaf for *_, leaf in sorted(rows)]) for lang, rows in groups.items()}
    order = sorted(trees, key=lambda lang: (lang is not None, lang or ""))
    root, above = plain_tree([trees[lang][0] for lang in order])
    expected = Counter((leaf, trees[lang][0], root, digest("".join(a + b for a, b in path + upper)))
                       for lang, upper in zip(order, above) for (*_, leaf), path in zip(sorted(groups[lang]), trees[lang][1]))
    assert Counter((r.leaf, r.subroot, r.root, r.proof) for r in found) == expected
    assert all(r.folded == root and r.false != root for r in found)


def test_trees_of_one_row_and_of_none(docs):
    leaves = docs.withColumn("leaf", merkle_manifest.row_hash("doc_id"))
    one = merkle_manifest.dataset_proofs(leaves.where("doc_id = 3")).collect()
    assert [(r.subroot, r.root, r.path) for r in one] == [(digest("1:3"), digest("1:3"), [])]
    assert merkle_manifest.dataset_proofs(leaves.limit(0)).isEmpty()


def plain_divergence(rows, top):
    letters = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    small = {k: k + 32 for k in range(65, 91)}
    in_docs, counts = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        terms = Counter(letters.findall((row.text or "").translate(small)))
        in_docs[row.lang or ""].update(terms.keys())
        counts[row.lang or "", row.source or ""].update(terms)
    for lang, found in in_docs.items():
        kept = [term for term, n in found.items() if n >= 3]
        groups = {source: n for (of, source), n in counts.items() if of == lang}

        def shares(n):
            total = sum(n[term] for term in kept)
            return {term: 1 + 10 ** 9 * (n[term] + 1) // (total + len(kept)) for term in kept}

        own, common = {source: shares(n) for source, n in groups.items()}, shares(sum(groups.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(-((p[t] - common[t]) ** 2 // common[t]), t.encode()) for t in kept if groups[source][t] and p[t] > common[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                yield from ((lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1))


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_divergence_equals_exact_counts(docs, digest_bits):
    # with 3 bits all digests stand for several terms
    found = source_divergence.vocabulary_divergence(docs, top_terms=3, digest_bits=digest_bits)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_divergence(docs.collect(), 3))


def test_divergence_without_terms(docs):
    assert source_divergence.vocabulary_divergence(docs.limit(0)).isEmpty()
    bare = source_divergence.vocabulary_divergence(docs.withColumn("text", F.lit(None).cast("string")).where("lang = 'en'"))
    assert {(r.part, r.value) for r in bare.collect()} == {("pair", 0)}
