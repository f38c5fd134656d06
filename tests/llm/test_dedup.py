import hashlib
import random
import re
from collections import Counter

import pytest

from eventlens.llm.byte_dedup import remove_repeated_bytes
from eventlens.llm.near_dedup import group_near_duplicates, keep_one_of_each
from eventlens.llm.substring_dedup import cut_repeats, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented words, with copies, shared passages, edits, repetition and odd rows."""
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices("abcdé", k=rng.randint(1, 6))) for _ in range(n))
    passage, original = text(40), text(200)
    texts: list[str | None] = [text(rng.randint(1, 120)) for _ in range(25)]
    texts += [text(10) + "\n" + passage + "\t" + text(rng.randint(0, 15)) for _ in range(12)]
    for _ in range(12):
        words = original.split()
        for _ in range(rng.randint(0, 7)):
            words[rng.randrange(len(words))] = text(1)
        texts.append(" ".join(words))
    texts += [original.upper(), original, "so " * 300, "so " * 250 + passage, None, "", " \n ", "one two", "One  two", text(30_000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3, t, "x", "y") for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows + rows[-3:] + [(None, "one two", "x", "y")], "doc_id long, text string, id string, span string")


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}


def test_passages_of_13_words_stay_only_where_they_stand_first(docs):
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    first = {}
    for i, text in sorted(texts_of(docs).items()):
        words = WORD.findall(text)
        runs = [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, run in enumerate(runs) if first.get(run, i) < i for j in range(13)}
        for run in runs:
            first.setdefault(run, i)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert WORD.findall(found[i].kept_text) == kept.split()


def test_cut_repeats_keeps_rows_and_columns(docs):
    cut = cut_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert cut.where("id <> 'x' or span <> 'y'").isEmpty()
    assert cut_repeats(docs.limit(0)).isEmpty()


def test_bytes_stay_only_where_they_stand_first(docs):
    found = {r.doc_id: r for r in remove_repeated_bytes(docs).collect()}
    seen = set()
    for i, text in sorted(texts_of(docs).items()):
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            string = data[k:k + 100]
            if string in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(x for x, g in zip(data, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(data), sum(gone), runs)
        assert found[i].kept_bytes == kept and found[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_groups_equal_a_comparison_of_all_pairs(docs):
    found = {r.doc_id: r for r in group_near_duplicates(docs).collect()}
    sets, root = {}, {}
    for i, text in sorted(texts_of(docs).items()):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        root[i] = i
        for j in list(root)[:-1]:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items() if i is not None} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert found[None].component_id is None and found[None].kept
    assert max(Counter(root.values()).values()) > 10


def test_one_document_of_each_group_stays(docs):
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in group_near_duplicates(docs).where("kept").collect()}
    assert keep_one_of_each(docs.limit(0)).isEmpty()


def test_no_link_between_short_texts_is_missed(spark):
    rng = random.Random(8)
    pairs = [" ".join(str(rng.randrange(10**9)) for _ in range(8)) for _ in range(15_000)]
    rows = [(2 * k + j, text if j else text.rsplit(" ", 1)[0]) for k, text in enumerate(pairs) for j in (0, 1)]
    groups = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert groups.where("component_id <> doc_id - doc_id % 2").isEmpty() and groups.count() == len(rows)
