import datetime
import random
import time
from hashlib import sha256
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import text_arrays as ta
from eventlens.llm.decontaminate import ItemSuffixes, leak_report, remove_leaks
from eventlens.llm.license_scan import Automaton, find_licenses
from eventlens.llm.packing import best_fit, pack_documents
from eventlens.llm.quality_rules import choose_cutoffs, judge, keep_good
from eventlens.llm.url_filters import filter_captures

ITEM = "Which of these five words would you rather remove from the list above"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [f"Before it. {ITEM.upper()}! After it.", "of these five words would you rather remove from", "of these five words would you rather remove the",
             "short item", "a short, item b", None, "", "w " * 20_000, "w " * 20_000]
    return spark.createDataFrame([(k, t, "s", "x") for k, t in enumerate(texts)], "doc_id long, text string, source string, found string")


def test_leaks_are_found_word_by_word(spark, docs):
    items = spark.createDataFrame([(7, ITEM), (12, "Short item!"), (3, None), (4, "")], "item_id int, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.longest_match, r.longest_match_at) for r in leak_report(docs, items).collect()}
    assert found[0] == (17, 13, 1, 13, 2)
    assert found[1] == (9, 0, 0, None, None) and found[2][1] == 0
    assert found[3] == (2, 2, 1, 2, 0) and found[4] == (4, 2, 1, 2, 1)
    assert found[5] == found[6] == (0, 0, 0, None, None)
    clean = remove_leaks(docs, items)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [1, 2, 5, 6, 7, 8]
    assert remove_leaks(docs, items.limit(0)).count() == docs.count() and leak_report(docs.limit(0), items).isEmpty()


def test_templates_skip_optional_and_replace_free_words():
    automaton = Automaton("made by {2} under [the] same terms")
    accepted = lambda text: automaton.match(iter(text.split()))
    assert accepted("made by us under the same terms and more") == 7
    assert accepted("made by under same terms") == 5
    assert accepted("made by all of us under same terms") == 0
    assert accepted("made by us under the other terms") == 0


def test_licenses(spark):
    texts = ["Released under the MIT License. Again: under the MIT-license!", "Licensed under the GNU General Public License, version 3.", None, "CC BY-NC"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in find_licenses(rows).collect()}
    assert found == {0: (2, 1, 6, "mit", "mit"), 1: (0, None, None, "", "gpl-3"), 2: (0, None, None, "", ""), 3: (1, 0, 0, "cc-by-nc", "cc-by-nc")}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_mandatory_wording_decides_the_license(spark):
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    gpl = ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
           "Foundation, either version {} of the License, or (at your option) any later version.")
    third = BSD[BSD.index("3. Neither"):BSD.index("THIS SOFTWARE")]
    # the altered conditions are made up for this test
    cases = [(commons.format(kind), label) for kind, label in (
        ("", "cc-by"), ("-NonCommercial", "cc-by-nc"), ("-ShareAlike", "cc-by-sa"), ("-NoDerivatives", "cc-by-nd"),
        ("-NonCommercial-ShareAlike", "cc-by-nc-sa"), ("-NonCommercial-NoDerivatives", "cc-by-nc-nd"))]
    cases += [(gpl.format(2), "gpl-2"), (gpl.format(3), "gpl-3"), (MIT, "mit"), (BSD, "bsd"), (BSD.replace(third, ""), "bsd"),
              (MIT.replace("conditions:", "conditions: The Software shall be used for Good, not Evil."), ""),
              (MIT.replace("sublicense, and/or sell", "and sublicense"), ""), (BSD.replace("2. Redis", "2. Military use is forbidden. Redis"), "")]
    rows = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in find_licenses(rows).collect()} == {k: label for k, (_, label) in enumerate(cases)}


def test_best_fit_takes_the_tightest_allowed_sequence():
    # the fourth piece fits tightest beside the first, but that one holds a copy of it
    assert best_fit([7, 6, 5, 3], [0, 1, 2, 3], [9, 1, 2, 9], capacity=10, per_source=2) == [0, 1, 2, 1]
    assert best_fit([2, 2, 2], [0, 0, 0], [1, 2, 3], capacity=10, per_source=2) == [0, 0, 1]


def test_every_word_is_packed_once(docs):
    pieces = pack_documents(docs, capacity=2048).toPandas()
    assert pieces.groupby("doc_id").n_words.sum().to_dict()[7] == 20_000
    assert pieces[pieces.n_words == 0].sequence.isna().all() and set(pieces.doc_id) == set(range(9))
    assert pieces.groupby("sequence").n_words.sum().max() <= 2048
    assert pack_documents(docs.limit(0)).isEmpty()


def test_quality_counts(spark):
    text = "a b c d a b c\nx* $y\n\n \nx* $y\nA b c"
    rows = spark.createDataFrame([(1, text, None), (2, None, "en"), (3, "", "en"), (None, "good " * 3, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = {r.doc_id: r for r in judge(rows, labels).collect()}
    r = found[1]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (14, 18, 4, 1, 6)
    assert found[2].n_words == found[3].n_words == 0 and found[2].base_failed and not found[2].kept
    assert [r.doc_id for r in keep_good(rows, labels).collect()] == [None]


def test_cutoffs_hold_the_exact_binomial_bound(spark):
    n, lost = 2000, 4
    rows = [("en", 100, 500, 0, 0, 0, 10, 0)] * (n - lost) + [("en", 100, 500, 400, 0, 0, 10, 0)] * lost + [("fr", 100, 500, 0, 0, 0, 10, 0)] * 20
    good = spark.createDataFrame(rows, "stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long")
    share, tests = 0.05 / 4, 8
    chance = sum(comb(n, k) * share ** k * (1 - share) ** (n - k) for k in range(lost + 1))
    assert chance <= 0.05 / tests
    cutoffs = {(r.stratum, r.rule): r.cutoff for r in choose_cutoffs(good).collect()}
    assert cutoffs["en", "symbols"] == 0.05 and not [k for k in cutoffs if k[0] == "fr"]


def test_captures_are_judged_as_of_their_day(spark):
    day = datetime.date
    entries = spark.createDataFrame([
        ("bad.org", "spam", "add", day(2022, 1, 10)), ("bad.org", "spam", "remove", day(2022, 3, 1)), ("bad.org", "spam", "remove", day(2022, 3, 1)),
        ("ok.bad.org", "allow", "add", day(2022, 1, 1)), (None, "spam", "add", day(2022, 1, 1))], "domain string, category string, action string, day date")
    captures = spark.createDataFrame([
        (1, "http://www.BAD.org/x", day(2022, 1, 9)), (2, "http://www.bad.org:80/", day(2022, 1, 10)), (3, "https://u@bad.org", day(2022, 2, 28)),
        (4, "http://bad.org", day(2022, 3, 1)), (5, "http://ok.bad.org", day(2022, 2, 1)), (6, "notbad.org", day(2022, 2, 1)), (7, None, None)],
        "host int, url string, fetched_on date")
    found = {r.capture.host: r.blocked for r in filter_captures(captures, entries).collect()}
    assert found == {1: False, 2: True, 3: True, 4: False, 5: False, 6: False, 7: False}


def test_leaks_equal_a_plain_search(spark):
    # made-up words, few enough that windows repeat within and across items
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choices("ab", k=n))
    items = [text(n) for n in (3, 5, 12, 12, 30, 40, 1)] + ["c " * 30, "a b", "a b"]
    docs = [text(n) for n in (0, 1, 2, 9, 40, 200)] + ["c " * 50, "x c c c", " ".join([*"xy", items[4], *"yx", items[5]])]
    expected = {}
    for k, doc in enumerate(docs):
        words, hit, found, longest = doc.split(), set(), set(), (0, 0)
        for at in range(len(words)):
            best, window_here = 0, False
            for name, item in enumerate(items):
                item = item.split()
                size = min(10, len(item))
                for start in range(len(item)):
                    n = 0
                    while at + n < len(words) and start + n < len(item) and words[at + n] == item[start + n]:
                        n += 1
                    best = max(best, n)
                    if n >= size:
                        hit |= set(range(at, at + n))
                        found.add(str(name))
                        window_here = True
            if window_here:
                longest = max(longest, (best, -at))
        expected[k] = (len(words), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), *(
            (longest[0], -longest[1]) if found else (None, None)))
    rows = leak_report(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                       spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.longest_match, r.longest_match_at) for r in rows} == expected


def test_repeated_words_take_no_quadratic_time():
    items = ItemSuffixes(pa.array(["0 " * 1000, "0 " * 990 + "1"]), 10)
    words = np.repeat(items.words[:1], 20_000)
    hasher, row_ends = ta.RunHasher(words), np.full(20_000, 20_000)
    began = time.monotonic()
    place, window = items.places(words, hasher, row_ends)
    longest = items.longest(np.unique(place), words, hasher, row_ends)
    assert time.monotonic() - began < 1
    assert len(place) == 19_991 and longest.max() == 1000 and longest[-1] == 10
