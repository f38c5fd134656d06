"""Find license notices with templates that are compiled into token automata.

A template lists the mandatory words of a notice. ``[...]`` holds words that may be left out, ``{n}`` stands for
up to n words of any kind, such as a name. A text is accepted where all mandatory words match exactly and in order.
Places to start from are found by the hashes of a template's first words, for a whole block of documents at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import text_arrays as ta
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

#: Words that name a license wherever they stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_MIT = """
permission is hereby granted free of charge to any person obtaining a copy of this {4} and associated documentation files
[the software] to deal in the software without restriction including without limitation the rights to use copy modify merge
publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so
subject to the following conditions
the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or
substantial portions of the software
the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of
merchantability fitness for a particular purpose and noninfringement in no event shall the {6} be liable for any claim
damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the
software or the use or other dealings in the software"""

#: With two or three conditions, numbered or not.
_BSD = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following
conditions are met
[1] [a] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
[2] [b] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following
disclaimer in the documentation and or other materials provided with the distribution
[[3] [c] neither the name of {16} may be used to endorse or promote products derived from this software without specific prior
written permission]
this software is provided by {12} as is and any express or implied warranties including but not limited to the implied
warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any
direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute
goods or services loss of use data or profits or business interruption however caused and on any theory of liability whether in
contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if
advised of the possibility of such damage"""

_GPL = "the gnu general public license [as published by the free software foundation] [either] version"
_GPL_HEADER = f"redistribute it and or modify it under the terms of {_GPL}"
_CREATIVE_COMMONS = "licensed under [a] [the] creative commons attribution"

#: Notices with optional and replaceable parts, and their labels.
TEMPLATES = [
    (_MIT, "mit"),
    ("licensed under the apache license version 2 0 [the license] you may not use this {3} except in compliance with the license", "apache-2"),
    (f"licensed under [the terms of] {_GPL} 2", "gpl-2"),
    (f"licensed under [the terms of] {_GPL} 3", "gpl-3"),
    (f"{_GPL_HEADER} 2", "gpl-2"),
    (f"{_GPL_HEADER} 3", "gpl-3"),
    (_BSD, "bsd"),
    (f"{_CREATIVE_COMMONS} 4 0 international license", "cc-by"),
    (f"{_CREATIVE_COMMONS} noncommercial 4 0 international license", "cc-by-nc"),
    (f"{_CREATIVE_COMMONS} sharealike 4 0 international license", "cc-by-sa"),
    (f"{_CREATIVE_COMMONS} noderivatives 4 0 international license", "cc-by-nd"),
    (f"{_CREATIVE_COMMONS} noncommercial sharealike 4 0 international license", "cc-by-nc-sa"),
    (f"{_CREATIVE_COMMONS} noncommercial noderivatives 4 0 international license", "cc-by-nc-nd"),
]

START_WORDS = 2


class Automaton:
    """A template as states: each reads one word, or any word, or moves on without reading."""

    def __init__(self, template: str):
        self.reads: list[str | None] = []
        self.skips: dict[int, list[int]] = {}
        opened: list[int] = []
        for token in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            here = len(self.reads)
            if token == "[":
                opened.append(here)
            elif token == "]":
                self.skips.setdefault(opened.pop(), []).append(here)
            elif token[0] == "{":
                n = int(token[1:-1])
                for k in range(n):
                    self.skips.setdefault(here + k, []).append(here + n)
                self.reads += [None] * n
            else:
                self.reads.append(token)

    def _reached(self, states: set[int]) -> set[int]:
        open_ = list(states)
        while open_:
            for after in self.skips.get(open_.pop(), ()):
                if after not in states:
                    states.add(after)
                    open_.append(after)
        return states

    def match(self, words: Iterator[str]) -> int:
        """How many words the shortest accepted beginning of ``words`` has, or 0."""
        states = self._reached({0})
        for n, word in enumerate(words, 1):
            states = self._reached({s + 1 for s in states if s < len(self.reads) and self.reads[s] in (None, word)})
            if len(self.reads) in states:
                return n
            if not states:
                break
        return 0


def _phrase_hash(words: str) -> tuple[int, int]:
    block = next(ta.text_blocks(pa.array([words])))
    begins, ends, _ = ta.find_words(block, ta.PUNCTUATION)
    hasher = ta.RunHasher(ta.hash_words(block, begins, ends, ta.FOLDED_BYTES))
    return len(begins), hasher.windows(len(begins))[0]


def _scan(phrases: dict[str, str], templates: list[tuple[str, str]]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = [(*_phrase_hash(words), label, None) for words, label in phrases.items()]
        wanted += [(*_phrase_hash(" ".join(t.split()[:START_WORDS])), label, Automaton(t)) for t, label in templates]
        for batch in batches:
            for block in ta.text_blocks(batch.column("text")):
                begins, ends, firsts = ta.find_words(block, ta.PUNCTUATION)
                hasher = ta.RunHasher(ta.hash_words(block, begins, ends, ta.FOLDED_BYTES))
                windows = {n: hasher.windows(n) for n in {w[0] for w in wanted}}
                found = [([], set(), set(), []) for _ in range(len(block))]

                def words(at: int, end: int) -> Iterator[str]:
                    for k in range(at, end):
                        yield block.data[begins[k]:ends[k]].tobytes().decode("utf-8", "replace").translate(_SMALL)

                for n, value, label, automaton in wanted:
                    for at in np.flatnonzero(windows[n] == value).tolist():
                        row = int(np.searchsorted(firsts, at, side="right")) - 1
                        if at + n > firsts[row + 1]:
                            continue
                        places, base, own, spans = found[row]
                        length = n if automaton is None else automaton.match(words(at, int(firsts[row + 1])))
                        if automaton is None:
                            places.append(at - int(firsts[row]))
                            base.add(label)
                        if length:
                            own.add(label)
                            spans.append((at - int(firsts[row]), at - int(firsts[row]) + length))
                n_words = np.diff(firsts)
                yield pa.record_batch({
                    "id": batch.column("id")[block.first_row:block.first_row + len(block)], "n_words": n_words,
                    "n_base": [len(f[0]) for f in found],
                    "first_word": pa.array([min(f[0], default=None) for f in found], pa.int64()),
                    "last_word": pa.array([max(f[0], default=None) for f in found], pa.int64()),
                    "base_labels": [",".join(sorted(f[1])) for f in found], "labels": [",".join(sorted(f[2])) for f in found],
                    "score": [len({k for a, b in f[3] for k in range(a, b)}) / max(int(n), 1) for f, n in zip(found, n_words)]})
    return scan


_SMALL = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """The licenses that each document names. A template must begin with ``START_WORDS`` mandatory words.

    Returns one row for each row of ``docs``: the id, n_words, n_base (places where a phrase stands), first_word and
    last_word (of these places; null without any), base_labels, labels (with those of accepted templates) and
    score, the share of all words that belong to license wording. Labels are sorted and joined by commas.
    Null texts have no words. Null ids are returned as they are. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        _scan(phrases, templates), f"id {id_type}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double").withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names, and where."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
