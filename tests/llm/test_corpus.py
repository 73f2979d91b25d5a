"""Corpus operators against plain Python on small texts made up for the tests."""

from __future__ import annotations

import base64
import collections
import hashlib
import itertools
import os
import random
import re
import time

import pytest

from tidewater.llm import decontamination, html_text, license_scan, line_dedup, ngram_join, packing, quality, quality_rules, toxicity, warc
from tidewater.session import run_folder

SCHEMA = "doc_id bigint, text string, row_key string, places int, n int"
EDGES = [(None, "a null key"), (900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "same words here"), (904, "same words here"), (905, "long " * 30_000)]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def documents(spark, rows):
    """A table with columns whose names the operators also use inside."""
    return spark.createDataFrame([(key, text, "x", 1, 2) for key, text in rows], SCHEMA)


def test_line_dedup_matches_plain_python(spark):
    rng = random.Random(1)
    pool = [" ".join(words(rng, 8)) for _ in range(30)]
    rows = []
    for key in range(40):
        own = [" ".join(words(rng, 8)) for _ in range(4)]
        at = rng.randrange(26)
        rows.append((key, "\n".join(own[:2] + pool[at : at + rng.randint(1, 5)] + [""] + own[2:])))
    seen, expected = set(), {}
    for key, text in rows:
        lines = re.split(r"\n(?=[^\n]*\S)", text)
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(line.strip() for line in lines[i : i + 3])
            if window in seen:
                gone |= {i, i + 1, i + 2}
            seen.add(window)
        expected[key] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    found = line_dedup.remove_repeated_lines(documents(spark, rows + EDGES))
    assert found.columns == ["doc_id", "text", "row_key", "places", "n"]
    got = found.collect()
    assert {r.doc_id: r.text for r in got if r.doc_id is not None and r.doc_id < 900} == expected
    assert any(expected[key] != text for key, text in rows)
    assert sorted((r.doc_id or 0, r.text or "") for r in got if r.doc_id is None or r.doc_id >= 900) == sorted((k or 0, t or "") for k, t in EDGES)


def test_line_dedup_finds_short_texts_and_long_lines(spark):
    rng = random.Random(8)
    one, two, three, four = (" ".join(words(rng, 20)) + "." for _ in range(4))
    long = " ".join(words(rng, 60))
    rows = [(1, "a b\nc"), (2, "a b\nc"), (3, f"x\n{one} {two} {three}\ny"), (4, f"z\n{four} {one} {two} {three}\nv"), (5, f"p\n{long}\nq"), (6, f"r\n{long}\ns")]
    found = {r.doc_id: (r.text, r.gone) for r in line_dedup.remove_repeated_lines(documents(spark, rows), removed="gone").collect()}
    assert found == {key: (text, 0) for key, text in rows} | {2: ("", 2), 4: (f"z\n{four}\nv", 0), 6: ("r\ns", 1)}


def test_repeats_within_a_text_keep_their_first_place(spark):
    rows = [(1, "A\n" * 5 + "end"), (2, "a\nb\n" * 3), (3, "x y" + " " * 2_000_000 + "z\n" + "\n" * 1_000_000), (4, "One. Two!  Three?\nFour"), (5, "five\nOne.\nTwo! Three?\n\nsix")]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()}
    assert found == dict(rows) | {1: "A\nA\nA\nend", 2: "a\nb\na\nb", 5: "five\nsix"}


def test_similar_components_match_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for group in range(8):
        base = words(rng, 80)
        for copy in range(5):
            own = list(base)
            for _ in range(copy if group % 2 else copy * 3):
                own[rng.randrange(80)] = words(rng, 1)[0]
            rows.append((group * 10 + copy, " ".join(own)))
    rows += [(200, rows[0][1].upper()), (201, "a b"), (202, "A  b"), (203, "b a")]
    rows += [(key, text) for key, text in EDGES if key and key != 904]

    sets = {}
    for key, text in rows:
        own = (text or "").lower().split()
        sets[key] = {tuple(own[i : i + 4]) for i in range(max(len(own) - 3, 1))} if own else set()
    parent = {key: key for key in sets}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = ngram_join.similar_components(documents(spark, rows), rule=ngram_join.Rule(4, 85)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {key: (len(own), root(key)) for key, own in sets.items()}

    kept = ngram_join.keep_one_of_similar(documents(spark, rows + [rows[0]]), rule=ngram_join.Rule(4, 85)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(key for key in sets if root(key) == key)


def test_benchmark_passages_are_found_with_replaced_words(spark):
    rng = random.Random(3)
    passages = [[word + "é" for word in words(rng, 30)] for _ in range(5)]
    benchmark = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(passages)] + [(9, None), (10, "")], "item_id bigint, text string")
    rows = [(key, " ".join(words(rng, 100))) for key in range(10)]
    for key, own in enumerate(passages, 20):
        own = list(own)
        own[9], own[17] = "other", "words"
        rows.append((key, " ".join(words(rng, 15) + own + words(rng, 15)).upper()))
    docs = documents(spark, rows + EDGES)
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.n_words, r.n_equal) for r in found) == [(20 + i, i, 15, 30, 28) for i in range(5)]
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 5


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_benchmark_overlaps_match_brute_force(spark, kind):
    rng = random.Random(9)
    items = [words(rng, n) for n in (1, 2, 5, 7, 8, 12, 20, 40, 90)] + [["ab"] * 30]
    ids = [None if i in (3, 7) else i if kind == "bigint" else f"q{i}" for i in range(len(items))]
    rows = []
    for key in range(60):
        own = list(items[key % len(items)])
        for _ in range(key % 4 * len(own) // 12):
            own[rng.randrange(len(own))] = "x"
        rows.append((key, " ".join(words(rng, rng.randint(0, 9)) + own[: len(own) - key % 3 * 2] + words(rng, 9))))
    expected = set()
    for key, text in rows:
        own = text.split()
        for name, item in zip(ids, items):
            best = (0, 0, 0)
            for shift in range(1 - len(item), len(own)):
                same = [own[i + shift] == item[i] if 0 <= i + shift < len(own) else None for i in range(len(item))]
                for i in range(len(item)):
                    for j in range(i + min(20, len(item)), len(item) + 1):
                        if None not in (same[i], same[j - 1]) and 5 * sum(same[i:j]) >= 4 * (j - i):
                            best = max(best, (j - i, sum(same[i:j]), -i - shift))
            if best[0] and (len(item) >= 8 or best[0] == best[1]):
                expected.add((key, name, -best[2], *best[:2]))
    benchmark = spark.createDataFrame([(name, " ".join(item)) for name, item in zip(ids, items)], f"item_id {kind}, text string")
    found = decontamination.benchmark_overlaps(documents(spark, rows), benchmark).collect()
    # Where replaced words lie so close that no mask fits between them, a passage may be missed.
    got = {tuple(r) for r in found}
    assert got <= expected and len(got) >= 0.97 * len(expected)
    assert {r for r in expected if r[3] == r[4]} <= got


def test_packing_is_whole_tight_and_gapless(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabulary folder")
    from tokenizers import Tokenizer

    rng = random.Random(4)
    rows = [(key, " ".join(words(rng, rng.randint(1, 150)))) for key in range(80)] + [(81, "a <|endoftext|> b")]
    rows += [row for row in EDGES if row[0] and row[0] != 904]
    found = packing.packed_documents(documents(spark, rows), folder, capacity=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    lengths, by_sequence = collections.Counter(), collections.defaultdict(list)
    for r in found:
        assert r.start == lengths[r.doc_id] or r.piece
        lengths[r.doc_id] += r.length
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert dict(lengths) == {key: len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for key, text in rows}
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by_sequence) <= 1.05 * sum(lengths.values()) / 256 + 1


def test_very_long_white_space_is_encoded():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabulary folder")
    from tokenizers import Tokenizer

    text = "a" + " " * 2_000_000 + "b"
    ids = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert packing.encode(text, folder).tolist() == [*ids, packing.END]


def test_quality_is_learned_on_rows_that_it_has_not_seen(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for key in range(400):
        own = words(rng, 60)
        good = key % 3 > 0
        rows.append((key, " ".join(own).capitalize() + "." if good else " ### ".join(own).upper()))
        labels.append((key, int(good)))
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    found = quality.quality_scores(documents(spark, rows + EDGES), labels).collect()
    held = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert held and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    assert len(found) == len(rows) + len(EDGES) and all(0 <= r.score <= 1 for r in found)
    assert quality.keep_good(documents(spark, rows[:9]), labels.limit(0)).count() == 9


def test_toxic_documents_are_told_from_clean_ones(spark):
    rng = random.Random(6)
    insults = ["idiot", "moron", "pathetic", "trash", "zzgrumbel"]
    rows = [(key, " ".join(words(rng, 40) + (rng.sample(insults, 3) if key % 4 == 0 else []))) for key in range(600)]
    labels = spark.createDataFrame([(key, int(key % 4 == 0)) for key in range(400)], "doc_id bigint, toxic int")
    found = toxicity.toxicity(documents(spark, rows + EDGES), labels).collect()
    new = [r for r in found if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert sum(r.is_toxic == int(r.doc_id % 4 == 0) for r in new) >= 0.98 * len(new)
    assert not any(r.is_toxic for r in found if r.doc_id is None or r.doc_id >= 900)


def test_rules_measure_like_plain_python(spark):
    rng = random.Random(7)
    rows = [(key, "\n".join(" ".join(rng.choices(["ab", "c#", "D|", "e"], k=rng.randint(0, 9))) for _ in range(12))) for key in range(30)]
    found = {r.doc_id: r for r in quality_rules.ledger(documents(spark, rows)).collect()}
    for key, text in rows:
        own, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        counts = collections.Counter(zip(own, own[1:], own[2:]))
        covered = {i + k for i in range(len(own) - 2) if counts[tuple(own[i : i + 3])] > 1 for k in range(3)}
        r = found[key]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(own), sum(map(len, own)), text.count("#") + text.count("|"))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
    entries = quality_rules.ledger(documents(spark, EDGES))
    assert entries.count() == len(EDGES)
    failed = {r.rule: r.failed for r in quality_rules.ablation(entries, "base").collect()}
    assert failed == {"few_words": 7, "repeated_words": 1}


def test_licences_follow_ordered_sentences(spark):
    texts = {
        1: "Some text.\nLicensed under the Apache License, Version 2.0.",
        2: "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        3: "The licence of this text is nobody's business.",
    }
    found = {r.doc_id: r.licences for r in license_scan.scan(documents(spark, [*texts.items(), (4, None)])).collect()}
    assert found == {1: ["Apache-2.0"], 2: ["BSD-2-Clause"], 3: [], 4: []}


def test_standard_notices_are_recognised_plain_and_as_comments(spark):
    gpl = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
    notices = {
        "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS.""",
        "GPL-2.0-or-later": gpl.format(";", ";", 2),
        "GPL-3.0-or-later": gpl.format(":", ",", 3),
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    }
    rows, expected = [], {}
    for name, notice in notices.items():
        for mark in ("", "# ", " * ", "// ", "-- "):
            expected[len(rows)] = [name]
            rows.append((len(rows), "x = 1\n" + "\n".join(mark + line for line in notice.split("\n"))))
    assert {r.doc_id: r.licences for r in license_scan.scan(documents(spark, rows)).collect()} == expected


def test_every_licence_has_its_statement_and_no_near_miss(spark):
    names = {licence: name for name, licence in license_scan.STATED.items()}
    rows, expected = [], {}
    for licence, name in names.items():
        for text, found in (
            (f"Some words.\nThis project is licensed under the {name.title()}.\nMore", [licence]),
            (f"# SPDX-License-Identifier: {licence}\nimport x", [licence]),
            (f"We compared the {name} with others.", []),
            (f"It is not licensed under the {name}.", []),
            (f"Licensed under the {name} of another planet.", []),
        ):
            expected[len(rows)] = found
            rows.append((len(rows), text))
    for kind, version, licence in (("Lesser ", "2.1", "LGPL-2.1-or-later"), ("Affero ", "3", "AGPL-3.0-or-later")):
        expected[len(rows)] = [licence]
        rows.append((len(rows), f"""This library is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General Public
License as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.

This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""))
    found = {r.doc_id: r.licences for r in license_scan.scan(documents(spark, rows)).collect()}
    assert {rows[i][1]: own for i, own in found.items() if own != expected[i]} == {}


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a.org/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a.org/3", None), (4, "x", "y" * 3_000_000), (None, "u", "z\r\n\r\nz")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = warc.read_archives(warc.write_archives(table, run_folder(spark, "archives"))).collect()
    got = {r.page_key: r for r in found}
    assert len(found) == len(pages)
    for key, _, html in pages:
        data, r = (html or "").encode(), got[None if key is None else str(key)]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert bytes(r.payload) == data if r.record_type == "response" else (r.page_key, r.refers_to) == ("1", "2")


def test_main_text_leaves_out_template_and_asides(spark):
    page = "<body><div>Site</div><nav>menu {0}</nav><div id=x>Text {0} <b>bo</b>ld &amp; more<p>two</div><div class='cookie-notice'>{0}</div><div>Imprint</div>"
    article = "<body><header>H</header><article><h1>T</h1><p>One<p>Two<form>no</form><div class=comments>no</div></article><aside>no</aside>"
    rows = [(i, f"http://h.org/{i}", page.format(i)) for i in range(30)] + [(90, "http://b.org/", article), (91, None, None), (92, "", "<div " * 3000)]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert all(found[i].startswith(f"Text {i} bold & more") and "Imprint" not in found[i] and "menu" not in found[i] for i in range(30))
    assert found[90] == "T One Two" and found[91] == ""


def test_state_classes_and_wrappers_dont_hide_articles():
    pages = {
        '<body class="page with-sidebar"><article class="post comments-open"><p>Text</article><div class="site-footer">no</div>': "Text",
        '<body><main class="no-sidebar"><p>Text</main><section class="comments"><article>no</article></section>': "Text",
        '<div class="widget"><article>Text</article></div><div class="widget">no</div>': "Text",
        '<p title="never ends>Text</p>': "Text",
        "a < b <b>c</b> d": "a < b c d",
        "x <a y": "x <a y",
    }
    assert {page: " ".join(text for _, text in html_text.blocks(html_text.parse(page))) for page in pages} == pages


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div></x>", "<!", "<p '", "<b><p \"x", "t", "<"])
def test_broken_pages_take_linear_time(part):
    page = "Text" + part * (1_000_000 // len(part))
    began = time.monotonic()
    assert html_text.blocks(html_text.parse(page))[0][1].startswith("Text")
    assert html_text.blocks(html_text.parse(page + ">"))[0][1].startswith("Text")
    assert time.monotonic() - began < 20


def main_texts(spark, rows):
    return {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}


def test_template_counts_inside_and_outside_articles(spark):
    page = "<body><div>Site</div><article><p>Share this page</p><p>{0}</p></article><div>Lead {0}</div>"
    rows = [(i, f"http://h.org/{i}", page.format(min(i, 10))) for i in range(30)]
    assert main_texts(spark, rows) == {i: "{0} Lead {0}".format(min(i, 10)) for i in range(30)}


def test_copies_of_a_page_are_not_its_template(spark):
    rows = [(i, f"http://h.org/{i}", f"<body><div>Site</div><p>Text {max(i, 20)}</p>") for i in range(30)]
    assert main_texts(spark, rows) == {i: f"Text {max(i, 20)}" for i in range(30)}


def test_every_layout_of_a_host_has_its_template(spark):
    one, two = "<body><div>Site</div><p>{}</p>", "<body><section>Shop</section><p class=x>{}</p><section>Terms</section>"
    rows = [(0, "http://h.org/0", None)] + [(i, f"http://h.org/{i}", (one if i < 20 else two).format(i)) for i in range(1, 26)]
    # A notice that the first page of its layout doesn't have.
    rows += [(i, f"http://n.org/{i}", "<body><div>Top</div>" + "<h2>Sale</h2>" * (i > 40) + f"<p>{i}</p>") for i in range(40, 50)]
    assert main_texts(spark, rows) == {i: str(i) if i else "" for i, _, _ in rows}


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, EDGES).limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    results = [
        line_dedup.remove_repeated_lines(docs), ngram_join.similar_components(docs), ngram_join.keep_one_of_similar(docs),
        decontamination.benchmark_overlaps(docs, benchmark), quality.quality_scores(docs, labels), toxicity.toxicity(docs, labels),
        quality_rules.ledger(docs), license_scan.scan(docs), html_text.main_text(pages),
        warc.read_archives(warc.write_archives(pages, run_folder(spark, "archives"))),
    ]
    if folder := os.environ.get("TOKENIZER_DIR"):
        results.append(packing.packed_documents(docs, folder))
    assert [r.count() for r in results] == [0] * len(results)
