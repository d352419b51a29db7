"""Token ids of whole texts, encoded inside Spark tasks.

The tokenizer must describe a vocabulary that drops white space and marks word ends
(``</w>``): a text's ids are then the ids of its words, one after the other, so each
distinct piece of a word is encoded once per worker process and looked up afterwards.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from calltrail.llm.words import split_words

#: Pieces of words after which a worker forgets what it has encoded. This bounds its
#: memory; the ids do not depend on it.
REMEMBERED = 600_000

#: Words that need no normalising but lower case. All their letters and digits are in
#: the ranges of PIECE, which cuts them as the vocabulary does. Other words go through
#: the tokenizer one by one.
PLAIN = "^[!-~À-ÖØ-öø-įı-ſ]+$"
PIECE = "('s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+)"

_encoders: dict[str, WordEncoder] = {}


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's JSON; by default the word-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts to unsigned 32-bit ids, without special tokens."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole = Tokenizer.from_str(tokenizer_json)
        # The same model, fed with lower-case pieces that are already separated.
        self.pieces = Tokenizer.from_str(tokenizer_json)
        self.pieces.normalizer = normalizers.Sequence([])
        self.pieces.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "removed"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ])
        self.ends = np.zeros(self.whole.get_vocab_size(), dtype=bool)
        for token, number in self.whole.get_vocab(with_added_tokens=False).items():
            self.ends[number] = token.endswith("</w>")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids start (one entry more than texts)."""
        words = split_words(texts)
        # Each distinct word as its pieces, each distinct piece as its ids.
        plain = pc.and_(pc.match_substring_regex(words.distinct, PLAIN), pc.invert(pc.match_substring(words.distinct, "<|")))
        cut = split_words(pc.if_else(plain, pc.replace_substring_regex(pc.utf8_lower(words.distinct), PIECE, r"\1 "), ""))
        pool, starts = _chosen(*self._ids_of_pieces(cut.distinct.to_pylist()), cut.codes)
        starts = starts[cut.starts]
        odd = np.flatnonzero(~plain.to_numpy(zero_copy_only=False))
        if len(odd):
            encodings = self.whole.encode_batch_fast(words.distinct.take(odd).to_pylist(), add_special_tokens=False)
            more = [np.array(e.ids, dtype="<u4") for e in encodings]
            first, size = starts[:-1].copy(), np.diff(starts)
            size[odd] = [len(ids) for ids in more]
            first[odd] = len(pool) + np.cumsum(size[odd]) - size[odd]
            ids, starts = _chosen(np.concatenate([pool, *more]), first, size, words.codes)
        else:
            ids, starts = _chosen(pool, starts[:-1], np.diff(starts), words.codes)
        return ids, starts[words.starts]

    def _ids_of_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        new = [piece for piece in pieces if piece not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, pieces
        for at in range(0, len(new), 1000):
            some = new[at : at + 1000]
            ids = self.pieces.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids
            raw = np.array(ids, dtype="<u4").tobytes()
            stops = [0, *((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()]
            self.known.update(zip(some, map(raw.__getitem__, map(slice, stops, stops[1:])), strict=True))
        raw = [self.known[piece] for piece in pieces]
        size = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw)) // 4
        return np.frombuffer(b"".join(raw), dtype="<u4"), np.cumsum(size) - size, size


def _chosen(pool: np.ndarray, first: np.ndarray, size: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``pool`` that ``codes`` name, end to end, and where each starts."""
    sizes = size[codes]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(first[codes] - starts[:-1], sizes)
    at += np.arange(len(at))
    return pool[at], starts


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker process, kept between tasks."""
    if tokenizer_json not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
    return _encoders[tokenizer_json]
