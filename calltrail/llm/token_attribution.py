"""How many tokens of a document each of its sections takes.

A document is encoded once, as a whole, so the counts add up to what training will see.
Tokens are joined to sections by their places in the text. A token that lies in several
sections counts for the one that holds most of its bytes, and for the first of them if
they hold equally many; tokens outside all sections count for none.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.storage import read_table

#: How the vocabulary cuts texts before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer runs of white space are encoded by themselves: the last but one alternative of the
#: pattern goes back over the whole run, which the library refuses beyond some 700,000 characters.
LONG_RUN = 100_000
_LONG_RUNS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)

_encodings: dict[bytes, tuple] = {}


def read_ranks(path: str | None = None) -> bytes:
    """A file of ranked byte sequences; by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _encoding(ranks: bytes) -> tuple:
    """The encoding of this worker process, that of runs of white space, and the bytes of each token."""
    if ranks not in _encodings:
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        sizes = np.zeros(max(merges.values()) + 1, dtype=np.int64)
        sizes[list(merges.values())] = [len(token) for token in merges]
        texts, runs = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={}) for pattern in (PATTERN, r"\s+"))
        _encodings[ranks] = texts, runs, sizes
    return _encodings[ranks]


def encode_whole(text: str, texts, runs) -> list[int]:
    """The ids of ``text``, however much white space it holds in a row.

    A run is one piece, without its last character if something follows: that goes with the rest.
    """
    ids, at = [], 0
    for run in _LONG_RUNS.finditer(text) if len(text) >= LONG_RUN else ():
        stop = run.end() - (run.end() < len(text))
        ids += texts.encode_ordinary(text[at : run.start()]) + runs.encode_ordinary(text[run.start() : stop])
        at = stop
    return ids + texts.encode_ordinary(text[at:])


def allocate(ends: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The section of each token, -1 for none.

    ``ends`` are the tokens' ends, each the next one's start; the sections
    ``[starts, stops)`` are sorted and do not overlap.
    """
    begins = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(stops, begins, "right")  # the first section that ends after the start
    last = np.searchsorted(starts, ends, "left") - 1  # the last one that starts before the end
    section = np.where(last >= first, first, -1)
    for token in np.flatnonzero(last > first):
        held = slice(first[token], last[token] + 1)
        shared = np.minimum(stops[held], ends[token]) - np.maximum(starts[held], begins[token])
        section[token] = first[token] + int(np.argmax(shared))
    return section


def count_section_tokens(docs: DataFrame, sections: Column, ranks: bytes) -> DataFrame:
    """One row per document: its tokens, those of each section and those of none.

    ``docs`` has doc_id and text; ``sections`` is an array of structs of name, start and end,
    in characters, sorted and without overlap. ``sections`` of the result has name and
    n_tokens in the same order. A null text has no tokens; sections that are null count as
    none. Repeated rows are counted each on its own.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, runs, sizes = _encoding(ranks)
        for batch in batches:
            totals, outside, counts = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("sections")):
                text, spans = text.as_py() or "", spans.as_py() or []
                ends = np.cumsum(sizes[encode_whole(text, encoding, runs)]) if text else np.empty(0, np.int64)
                edges = np.array([(s["start"], s["end"]) for s in spans], dtype=np.int64).reshape(-1, 2)
                if not text.isascii():  # from characters to bytes
                    raw = np.frombuffer(text.encode(), np.uint8)
                    edges = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))[np.minimum(edges, len(text))]
                held = np.bincount(allocate(ends, edges[:, 0], edges[:, 1]) + 1, minlength=len(spans) + 1)
                totals.append(len(ends))
                outside.append(int(held[0]))
                counts.append([{"name": s["name"], "n_tokens": int(n)} for s, n in zip(spans, held[1:])])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(totals, pa.int64()), "n_outside": pa.array(outside, pa.int64()),
                "sections": pa.array(counts, pa.list_(pa.struct([("name", pa.string()), ("n_tokens", pa.int64())]))),
            })

    kind = "doc_id long, n_tokens long, n_outside long, sections array<struct<name:string,n_tokens:long>>"
    return docs.select("doc_id", "text", sections.alias("sections")).mapInArrow(count, kind)


def line_sections(text: Column) -> Column:
    """A text's first line as its 'heading' and everything after it as its 'body'."""
    text = F.coalesce(text, F.lit(""))
    heading = F.length(F.substring_index(text, "\n", 1))
    section = lambda name, start, end: F.struct(F.lit(name).alias("name"), start.cast("int").alias("start"), end.cast("int").alias("end"))
    return F.array(section("heading", F.lit(0), heading), section("body", F.least(heading + 1, F.length(text)), F.length(text)))


def run_token_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the headings and bodies of the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    return count_section_tokens(docs, line_sections(F.col("text")), read_ranks())
