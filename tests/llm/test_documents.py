"""Operators on documents, compared with brute force on small made-up texts."""

from __future__ import annotations

import glob
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from calltrail.llm import decontamination, license_scan, near_duplicates, packing, quality, token_attribution, token_files
from calltrail.llm.fm_index import FmIndex
from calltrail.llm.token_ids import read_tokenizer

SPACE = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_brute_force(docs, texts):
    def shingles(text):
        words = re.findall(SPACE, lower(text))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = {r.doc_id: r for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert len(set(root)) < len(texts) - 20


def test_near_duplicates_without_ids_and_with_repeated_rows(spark):
    text = "some words that are long enough for several shingles of five"
    rows = [(7, text), (7, text), (9, text), (None, text), (None, "nothing else has this text")]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == Counter(
        {(7, 7, True): 2, (9, 7, False): 1, (None, 7, False): 1, (None, None, True): 1})


def test_links_reach_across_blocks(monkeypatch, docs):
    expected = sorted(map(tuple, near_duplicates.find_near_duplicates(docs).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert sorted(map(tuple, near_duplicates.find_near_duplicates(docs).collect())) == expected


def test_fm_index_finds_every_occurrence():
    text = np.random.default_rng(1).integers(1, 5, 600)
    index = FmIndex(text, 4)
    patterns = np.array([text[5:9], text[590:594], [1, 1, 1, 1], [4, 4, 4, 4]])
    for pattern, low, high in zip(patterns, *index.search(patterns)):
        places = [i for i in range(597) if (text[i : i + 4] == pattern).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == places


@pytest.mark.parametrize("block", [16_000_000, 150])
def test_benchmark_passages_match_brute_force(spark, docs, texts, block, monkeypatch):
    monkeypatch.setattr(decontamination.phrase_blocks, "__defaults__", (block,))
    items = [(1, " ".join(texts[7].split()[20:45])), (20, texts[-1].split("\n")[1].upper()), (3, "one"), (4, ""), (None, "one"), (5, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    found = {r.doc_id: r for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for item, phrase in ((i, split(t)) for i, t in items if i is not None):
            size = min(10, len(phrase))
            windows = {tuple(phrase[a : a + size]) for a in range(len(phrase) - size + 1)} if size else set()
            for a in range(len(words) - size + 1):
                if tuple(words[a : a + size]) in windows:
                    hit |= set(range(a, a + size))
                    names.add(str(item))
        row = found[i]
        assert (row.n_words, row["items"]) == (len(words), sorted(names))
        assert {w for s in row.spans for w in range(s.start, s.end)} == hit
    clean = decontamination.remove_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert decontamination.find_benchmark_passages(clean, benchmark).where(F.size("spans") > 0).count() == 0
    kept = {r.doc_id: r.text for r in clean.collect()}
    assert 3 not in kept and all(kept[i] == texts[i] for i, r in found.items() if not r.spans)


@pytest.mark.parametrize("block", [16_000_000, 150])
def test_no_passage_is_left_where_a_cut_joins_words(spark, block, monkeypatch):
    monkeypatch.setattr(decontamination.phrase_blocks, "__defaults__", (block,))
    passage, other = (" ".join(f"{letter}{i}" for i in range(12)) for letter in "pq")
    within = passage
    for _ in range(4):  # a copy in the middle of a copy, several times
        words = within.split()
        within = " ".join([*passage.split()[:6], *words, *passage.split()[6:]])
    rows = [(1, f"Start. {within} End."), (2, passage), (3, f"kept {other[:20]}"), (4, None), (5, f"a {passage} b {other} c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage), (2, other)], "item_id long, text string")
    left = decontamination.remove_benchmark_passages(docs, benchmark)
    assert dict(map(tuple, left.collect())) == {1: "Start. End.", 3: rows[2][1], 4: None, 5: "a b c"}


def test_quality_measures_match_brute_force(docs, texts):
    found = {r.doc_id: r for r in quality.score_quality(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(SPACE, text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {p for a in range(len(words) - 2) if windows[tuple(words[a : a + 3])] > 1 for p in (a, a + 1, a + 2)}
        lines = [line for line in (text or "").split("\n") if re.search(SPACE, line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    good = quality.keep_good_documents(docs)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == {i for i, r in found.items() if r.kept}


def test_quality_rejects_text_unlike_its_language(spark):
    # Made-up documents of one language, and one of symbols.
    rows = [(i, " ".join(f"the {chr(97 + (i * k) % 26)}{k} of" for k in range(60)), "en") for i in range(200)]
    rows.append((999, " ".join(f"$$#{k}%%" for k in range(120)), "en"))
    found = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [r.doc_id for r in found.where("not kept and not base_failed").collect()] == [999]


def test_quality_judges_languages_without_common_words(spark):
    # Made-up documents whose words are all different, and one of symbols.
    rows = [(i, " ".join(f"w{chr(97 + i)}{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(150)), "xx") for i in range(20)]
    rows.append((999, " ".join(f"$$#{k}%%" for k in range(120)), "xx"))
    found = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [r.doc_id for r in found.where("not kept and not base_failed").collect()] == [999]


def test_rare_languages_have_a_mix_of_their_own(spark):
    # Made-up texts: the small language has less than a thousandth of all words.
    texts = spark.range(0, 400, 1, 8).select(F.expr("repeat('one of the many ', 2500)").alias("text"), F.lit("large").alias("lang"))
    small = spark.createDataFrame([("la casa de " * 100, "small")] * 10, "text string, lang string")
    assert {r.lang for r in quality.language_mixes(texts.union(small)).collect()} == {"large", "small"}


def encoded(texts, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [np.array([*e.ids, end], "<u4") for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


#: Made-up texts on which a shortcut in encoding could differ from the tokenizer.
ODD_TEXTS = ["<|endoftext|> a", "It's DON'T we'll''s 12ab3 a\x1cb c\x85d e\xa0f", "İs ΣΑΣ é é ſ </w> a</w>b", "'", "''s", "日本 語x"]


def test_token_files_round_trip(spark, texts, tmp_path):
    texts = texts + ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"), read_tokenizer())
    start, rows = 0, token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id")
    sums = {r.doc_id: r for r in token_files.id_checksums(rows).collect()}
    for row, ids in zip(rows.collect(), encoded(texts, 2), strict=True):
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids.tolist())
        assert (sums[row.doc_id].n_tokens, sums[row.doc_id].ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_can_be_read_in_part(spark, tmp_path):
    # Made-up texts, long enough for several pages.
    path = str(tmp_path / "ids")
    docs = spark.range(40_000).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 40), i -> substr(sha1(concat(id, '-', i)), 1, 6))) AS text")
    token_files.write_token_files(docs, path, read_tokenizer())
    positions = token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens")
    assert "ids:array" not in positions._jdf.queryExecution().executedPlan().toString()
    for file in glob.glob(f"{path}/*.parquet"):
        footer = pq.ParquetFile(file).metadata
        for group in map(footer.row_group, range(footer.num_row_groups)):
            columns = {c.path_in_schema.split(".")[0]: c for c in map(group.column, range(group.num_columns))}
            assert all(c.has_offset_index and c.has_column_index for c in columns.values())
            assert columns["ids"].has_dictionary_page and "RLE_DICTIONARY" in columns["ids"].encodings
            assert all("DELTA_BINARY_PACKED" in columns[name].encodings for name in ("doc_id", "part_start", "n_tokens"))
            assert group.total_byte_size < 40 << 20


def test_packing_keeps_every_id_once(docs, texts):
    pieces = packing.pack_documents(docs, read_tokenizer(), length=256).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = b"".join(own.ids)
        assert ids == encoded([texts[doc_id]], 1)[0].tobytes() and list(own.start) == [0, *own.length.cumsum()[:-1]]
    assert pieces.doc_id.nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        total = int(own.length.sum())
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and total <= 256 and total & (total - 1) == 0


def test_hilbert_neighbours_are_one_step_apart():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    along = points[np.argsort(packing.hilbert_keys(points, 3))]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_tokens_go_to_the_section_that_holds_most():
    ends, starts, stops = np.array([4, 8, 9, 20]), np.array([0, 5, 12, 13]), np.array([5, 9, 13, 18])
    assert token_attribution.allocate(ends, starts, stops).tolist() == [0, 1, 1, 3]


def test_section_tokens_add_up(docs):
    rows = token_attribution.count_section_tokens(docs, token_attribution.line_sections(F.col("text")), token_attribution.read_ranks())
    for row in rows.collect():
        assert row.n_tokens == row.n_outside + sum(s.n_tokens for s in row.sections)


def test_long_white_space_is_encoded_like_any_other(spark, monkeypatch):
    encoding, runs, _ = token_attribution._encoding(token_attribution.read_ranks())
    texts = [f"{a}{space * 300}{b}" for space in (" ", "\n", " \n\t", "\u2003") for a in ("", "a", "a.") for b in ("", "b", "1", "(", "\x1c")]
    texts.append("x".join(texts))
    monkeypatch.setattr(token_attribution, "_LONG_RUNS", re.compile(token_attribution._LONG_RUNS.pattern.replace("100000", "100")))
    monkeypatch.setattr(token_attribution, "LONG_RUN", 100)
    for text in texts:
        assert token_attribution.encode_whole(text, encoding, runs) == encoding.encode_ordinary(text)


def test_a_text_with_two_million_spaces(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b\nbody")], "doc_id long, text string")
    (row,) = token_attribution.count_section_tokens(docs, token_attribution.line_sections(F.col("text")), token_attribution.read_ranks()).collect()
    assert row.n_tokens == 2_000_003 and row.sections[0].n_tokens == 2_000_001  # a, spaces, b; then the line end and the body


def test_licenses_follow_ordered_rules(spark):
    bsd = [s for s, i in license_scan.SENTENCES.items() if i.startswith("BSD")]
    rows = [(1, "x.\nReleased under the MIT  License.\nAll rights reserved."), (2, ". ".join(bsd)), (3, ". ".join(bsd[:3])),
            (4, "Licensed under the Apache License, Version 2.0."), (5, None), (6, bsd[0])]
    found = {r.doc_id: (r.licenses, r.unmatched) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (["MIT", "all-rights-reserved"], []), 2: (["BSD-3-Clause"], []), 3: (["BSD-2-Clause"], []),
                     4: (["Apache-2.0"], []), 5: ([], []), 6: ([], ["BSD-grant"])}


#: Notices as their licences publish them, with made-up holders.
MIT_TEXT = """MIT License

Copyright (c) 2020 Some Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY.
"""
BSD_TEXT = """Copyright (c) 2020, Some Holder

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """
3. Neither the name of %s nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
APACHE_TEXT = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
FOUNDATION_TEXT = """See the NOTICE file for additional information regarding
copyright ownership.  The ASF licenses this file to You under the Apache License, Version 2.0
(the "License"); you may not use this file except in compliance with
the License.  You may obtain a copy of the License at
"""
GPL_TEXT = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""


def test_published_notices_are_found_as_they_are_wrapped(spark):
    marked = lambda text, mark: "".join(f"{mark} {line}\n" for line in text.split("\n"))
    named = BSD_TEXT + BSD_ENDORSEMENT
    cases = [
        (MIT_TEXT, "MIT"), (marked(MIT_TEXT, " *"), "MIT"), (MIT_TEXT.replace("\n", "\r\n"), "MIT"),
        (BSD_TEXT, "BSD-2-Clause"), (named % "the copyright holder", "BSD-3-Clause"), (marked(named % "Some Holder Inc.", "//"), "BSD-3-Clause"),
        (named.replace("1. ", "(1) ").replace("2. ", "(2) ").replace("3. ", "(3) ") % "the University", "BSD-3-Clause"),
        (APACHE_TEXT, "Apache-2.0"), (marked(APACHE_TEXT, "#"), "Apache-2.0"), (FOUNDATION_TEXT, "Apache-2.0"),
        (GPL_TEXT, "GPL-3.0-or-later"), (GPL_TEXT.replace("software:", "software;"), "GPL-3.0-or-later"),
        ("Some tool\nReleased under the MIT License\nby its authors", "MIT"),
    ]
    rows = [(i, text) for i, (text, _) in enumerate(cases)]
    found = {r.doc_id: (r.licenses, r.unmatched) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: ([name], []) for i, (_, name) in enumerate(cases)}


def test_empty_tables(spark, no_docs, tmp_path):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0
    assert decontamination.remove_benchmark_passages(no_docs, benchmark).count() == 0
    assert quality.keep_good_documents(no_docs).count() == 0
    assert packing.pack_documents(no_docs, read_tokenizer()).count() == 0
    assert license_scan.scan_licenses(no_docs).count() == 0
    token_files.write_token_files(no_docs, str(tmp_path / "none"), read_tokenizer())
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_links_are_found_beside_a_passage_that_many_documents_share(spark):
    # Made-up texts: 300 documents share most of a passage, and each has one near copy. The
    # shared passage puts unlike documents into the same bands as the copies.
    passage = " ".join(f"p{i}" for i in range(80))
    rows = []
    for d in range(300):
        own = [f"d{d}w{i}" for i in range(60)]
        rows += [(d, f"{passage} {' '.join(own)}"), (d + 1000, f"{passage} {' '.join(own[:-30])} other{d}")]
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in got.collect()} == {(d, d % 1000) for d, _ in rows}
