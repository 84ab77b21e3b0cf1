"""Token counts of whole texts without building their token ids.

The vocabulary has no piece with a space inside and none with a line feed, so merging never
crosses the start of a word.  A text's count is therefore the sum, over its distinct
pre-tokens, of frequency times pieces of that pre-token.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.common import map_arrow, utf8

# Distinct pre-tokens whose pieces a worker keeps from batch to batch (about 15 MB).
KEPT_PRETOKENS = 100_000

SPACED = re.compile(rb" +[^ ]*")


class PieceCounts:
    """Pieces of each distinct pre-token, counted once and kept for later batches."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        self.pieces: dict[bytes, int] = {}

    def of(self, texts: list[bytes]) -> list[int]:
        """Tokens of each whole text."""
        frequencies = [Counter(pretokens(text)) for text in texts]
        needed = set().union(*frequencies)
        new = list(needed - self.pieces.keys())
        # The model itself puts a space before whatever it encodes.
        encoded = self.model.encode([x.removeprefix(b" ").decode() for x in new], num_threads=1)
        for pretoken, ids in zip(new, encoded):
            # A pre-token that opens a line has no such space, which then was a piece of its own.
            self.pieces[pretoken] = max(len(ids), 1) - pretoken.startswith(b"\n")
        counts = [sum(n * self.pieces[x] for x, n in frequency.items()) for frequency in frequencies]
        if len(self.pieces) > KEPT_PRETOKENS:
            self.pieces = {x: self.pieces[x] for x in needed}
        return counts


@cache
def piece_counts(model_file: str) -> PieceCounts:
    """One for each worker, which keeps it for its next tasks."""
    return PieceCounts(model_file)


def pretokens(text: bytes) -> list[bytes]:
    """Parts of a text that are encoded independently of each other.

    Where single spaces separate the words, a part is a word without its space.  Otherwise parts
    keep their spaces, since runs of spaces have pieces of their own.
    """
    if not text:
        return []
    text = text.replace("▁".encode(), b" ")
    if text.startswith(b" ") or b"  " in text:
        return SPACED.findall(b" " + text)
    return text.replace(b"\n", b" \n").split(b" ")


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``documents``.

    ``model_file`` is a SentencePiece BPE model readable on every executor.  No begin, end or
    padding tokens are counted.  A null text counts as empty: 0 bytes and 0 tokens.  Repeated
    rows and null ids give a row each; other columns are ignored.
    """
    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        texts = utf8(batch.column("text"))
        tokens = piece_counts(model_file).of(texts)
        return {"doc_id": batch.column("doc_id"), "n_bytes": [len(x) for x in texts], "n_tokens": tokens,
                "over_limit": [n > limit for n in tokens]}

    return map_arrow(documents.select("doc_id", "text"), rows, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
