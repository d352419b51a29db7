"""Licences named in documents, recognised by their sentences.

Known licence sentences are found whatever their punctuation, case and line breaks. Their
identifiers, in the order of the text, are matched with ordered rules: the first rules need
the longest sequences, and a sequence that a rule has matched counts for no later rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.storage import read_table

#: Licence sentences, as their words in lower case, and their identifiers. 'somebody' stands for
#: a name of up to twenty words, which is on one line if it comes first.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "MIT-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "MIT-notice",
    "the above copyright notice and this permission notice including the next paragraph shall be included in all copies or substantial portions of the software": "MIT-notice",
    "released under the mit license": "MIT-name",
    "licensed under the mit license": "MIT-name",
    "licensed under the apache license version 2 0": "Apache-2.0-name",
    "licensed under the apache license version 2 0 the license": "Apache-2.0-name",
    "somebody licenses this file to you under the apache license version 2 0 the license": "Apache-2.0-name",
    "you may not use this file except in compliance with the license": "Apache-compliance",
    "this work is licensed under the gnu general public license version 3": "GPL-3.0-name",
    "somebody is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "GPL-3.0-or-later-terms",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "BSD-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "BSD-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "BSD-binary",
    "neither the name of somebody nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "BSD-endorsement",
    "licensed under cc by 4 0": "CC-BY-4.0-name",
    "licensed under cc by sa 4 0": "CC-BY-SA-4.0-name",
    "licensed under cc by nc 4 0": "CC-BY-NC-4.0-name",
    "all rights reserved": "reserved",
}

#: Licences and the sentence sequences that show them, in the order in which they apply.
RULES = (
    ("BSD-3-Clause", ("BSD-grant", "BSD-source", "BSD-binary", "BSD-endorsement")),
    ("BSD-2-Clause", ("BSD-grant", "BSD-source", "BSD-binary")),
    ("Apache-2.0", ("Apache-2.0-name", "Apache-compliance")),
    ("MIT", ("MIT-grant", "MIT-notice")),
    ("MIT", ("MIT-name",)),
    ("Apache-2.0", ("Apache-2.0-name",)),
    ("GPL-3.0-or-later", ("GPL-3.0-or-later-terms",)),
    ("GPL-3.0-only", ("GPL-3.0-name",)),
    ("CC-BY-4.0", ("CC-BY-4.0-name",)),
    ("CC-BY-SA-4.0", ("CC-BY-SA-4.0-name",)),
    ("CC-BY-NC-4.0", ("CC-BY-NC-4.0-name",)),
    ("all-rights-reserved", ("reserved",)),
)


def _pattern(sentence: str) -> str:
    """``sentence`` with anything but a sentence's end between its words."""
    def name(between: str) -> str:
        return f"[a-z0-9]++(?:{between}++[a-z0-9]++){{0,19}}?"

    # Names have full stops of their own, as in 'Inc.'.
    words = [(name("[^a-z0-9]") + "E?" if i else name(r"[^a-z0-9E\n:;]")) if word == "somebody" else word for i, word in enumerate(sentence.split())]
    return "[^a-z0-9E]++".join(words)


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known licence sentences of ``text``, in its order.

    A known sentence starts and ends where a line, a sentence or a part of one before a colon
    or semicolon does, and may be wrapped over several lines, with comment marks or without.
    """
    lowered = F.lower(text)
    # 'E' marks the ends of sentences, since the text has no capitals: full stops and the like,
    # unless inside a word or version number, and lines without words.
    ended = F.regexp_replace(lowered, r"[.!?]++(?![a-z0-9])|\n[^a-z0-9\n]*+(?=\n)", "E")
    # A list number may come before the sentence.
    known = r"(?<=[E\n:;])[^a-z0-9E]*+(?:[a-z0-9][^a-z0-9E]++)?(" + "|".join(map(_pattern, SENTENCES)) + r")(?=[^a-z0-9E\n:;]*+[E\n:;])"
    found = F.regexp_extract_all(F.concat(F.lit("E"), ended, F.lit("E")), F.lit(known), F.lit(1))
    name = lambda s: F.coalesce(*[F.when(s.rlike(f"^(?:{_pattern(k)})$"), F.lit(i)) for k, i in SENTENCES.items()])
    # Most texts have none of these words and need no closer look.
    return F.when(lowered.rlike("licen[sc]e|permi|redistribut|copyright|rights"), F.transform(found, name)).otherwise(F.array().cast("array<string>"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: its licence sentences, and its licences by the rules.

    ``docs`` has doc_id and text; other columns are ignored. ``licenses`` is sorted and
    names each licence once. ``unmatched`` holds the identifiers that no rule used. A
    null text has none of these. Repeated rows are scanned each on its own.
    """
    found = docs.select("doc_id", sentence_ids(F.coalesce("text", F.lit(""))).alias("sentences"))
    # Identifiers between bars, so that a rule matches whole ones that follow each other.
    found = found.withColumns({"_left": F.concat(F.lit("|"), F.array_join("sentences", "|"), F.lit("|")), "licenses": F.array().cast("array<string>")})
    for license_id, sequence in RULES:
        wanted = F.lit("|" + "|".join(sequence) + "|")
        found = found.withColumns({
            "licenses": F.when(F.contains("_left", wanted), F.array_append("licenses", F.lit(license_id))).otherwise(F.col("licenses")),
            # Twice, since neighbours share a bar.
            "_left": F.replace(F.replace("_left", wanted, F.lit("||")), wanted, F.lit("||")),
        })
    return found.select("doc_id", "sentences", F.array_sort(F.array_distinct("licenses")).alias("licenses"), F.array_remove(F.split("_left", "\\|"), "").alias("unmatched"))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`scan_licenses` over the documents table."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
