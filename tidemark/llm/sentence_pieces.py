"""SentencePiece encoding as a lattice of joined substrings, and decoding.

A text falls into pre-tokens, which repeat a great deal.  Every different one is encoded once in a
batch: its substrings are joined to the table of pieces, and the pieces found in it are folded into
its encoding.  Texts stay in the task that reads them, as they and their vocabulary are all there is
to move.  The model is a merge model, so the fold makes its merges in order of their rank; the path
with the best sum of scores, which a unigram model asks for, would give other tokens.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.common import map_arrow

SPACE = "▁"

# Parts that no piece reaches across: spaces with what follows them, line feeds, and starts of lines.
PRETOKENS = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")

# Characters of a pre-token whose boundaries fit the bits of one number.  Longer ones are rare and
# are encoded by the library.
LATTICE_CHARS = 60

CODE_POINTS = 0x110000

# Encoded pre-tokens that a worker keeps from batch to batch (about 40 MB).
KEPT_PRETOKENS = 200_000


@cache
def model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def pretokens(text: str | None) -> list[str]:
    return PRETOKENS.findall(SPACE + text.replace(" ", SPACE)) if text else []


@cache
def piece_table(model_file: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Every prefix of the model's pieces, with the id (-1 for none) and rank of those that are pieces.

    A prefix is written as the number of the one before it and its last character, so that a
    substring is found character by character.  Control and byte pieces are no part of any text.
    """
    pieces = model(model_file)
    plain = [i for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    ids = {pieces.id_to_piece(i): i for i in plain}
    prefixes = {x: i for i, x in enumerate(sorted({piece[:n] for piece in ids for n in range(1, len(piece) + 1)}))}
    steps = [prefixes.get(x[:-1], -1) * CODE_POINTS + ord(x[-1]) for x in prefixes]
    found = [ids.get(x, -1) for x in prefixes]
    _, ranks = np.unique([-pieces.get_score(i) if i >= 0 else 0 for i in found], return_inverse=True)
    return pa.array(steps, pa.int64()), np.array(found, np.int32), ranks


def lattice(words: list[str], lengths: np.ndarray, model_file: str) -> tuple[np.ndarray, ...]:
    """(word, start, end, id) of every piece found in ``words``, in order of word, rank and place."""
    steps, ids, ranks = piece_table(model_file)
    characters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    word = np.repeat(np.arange(len(words)), lengths)
    ends = lengths.cumsum()
    at, last = np.arange(len(characters)), ends[word]
    prefix, size, edges = np.full(len(characters), -1), 0, []
    while len(at):
        found = pc.index_in(pa.array(prefix * CODE_POINTS + characters[at + size]), value_set=steps).fill_null(-1).to_numpy()
        size += 1
        whole = np.flatnonzero((found >= 0) & (ids[found] >= 0))
        edges.append((at[whole], np.full(len(whole), size), found[whole]))
        # What no piece begins with is not looked up at greater lengths, nor is what has ended.
        going_on = np.flatnonzero((found >= 0) & (at + size < last))
        at, last, prefix = at[going_on], last[going_on], found[going_on].astype(np.int64)
    at, size, found = map(np.concatenate, zip(*edges))
    word = word[at]
    start = at - (ends - lengths)[word]
    # Pieces of one rank go by their place, short ones first.
    order = np.argsort(((word * len(ids) + ranks[found]) * LATTICE_CHARS + start) * (LATTICE_CHARS + 1) + size)
    word, start = word[order], start[order]
    return word, start, start + size[order], ids[found[order]]


def merged(word: np.ndarray, start: np.ndarray, end: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The edges that form the encodings: neighbours are joined piece by piece in order of rank.

    The state of a word is one bit for each boundary between characters that is still there.  Each
    step takes the next edge of all words at once.
    """
    bit = np.left_shift(np.int64(1), np.arange(LATTICE_CHARS + 2))
    bounds = bit[lengths + 1] - 1
    ends, inside = bit[start] | bit[end], bit[end] - bit[start + 1]
    joining = np.flatnonzero(end - start > 1)
    counts = np.bincount(word[joining], minlength=len(lengths))
    first = np.cumsum(counts) - counts
    active = np.flatnonzero(counts)
    step = 0
    while len(active):
        edge = joining[first[active] + step]
        now = bounds[active]
        inner = now & inside[edge]
        joins = (now & ends[edge] == ends[edge]) & (inner != 0) & (inner & (inner - 1) == 0)
        bounds[active] = np.where(joins, now - inner, now)
        step += 1
        active = active[counts[active] > step]
    # An edge is on the path if its ends are boundaries and none is left between them.
    return bounds[word] & (ends | inside) == ends


def encode_pretokens(words: list[str], model_file: str) -> dict[str, bytes]:
    """The ids of every distinct word, as 32-bit numbers."""
    short = [x for x in words if len(x) <= LATTICE_CHARS]
    lengths = np.array([len(x) for x in short], np.int64)
    encoded = {}
    if short:
        word, start, end, ids = lattice(short, lengths, model_file)
        path = np.flatnonzero(merged(word, start, end, lengths))
        path = path[np.argsort(word[path] * LATTICE_CHARS + start[path])]
        word, ids = word[path], ids[path].astype("<i4").tobytes()
        covered = np.bincount(word, end[path] - start[path], len(short)) == lengths
        to = 4 * np.cumsum(np.bincount(word, minlength=len(short)))
        encoded = {x: ids[a:b] for x, a, b, ok in zip(short, [0, *to.tolist()], to.tolist(), covered.tolist()) if ok}
    # Characters without a piece become bytes, which the library knows how to write.
    return encoded | {x: np.array(library_ids(x, model_file), "<i4").tobytes() for x in words if x not in encoded}


def library_ids(word: str, model_file: str) -> list[int]:
    """Ids of one pre-token by the library, which puts a space before all it encodes."""
    if word == SPACE:
        return [model(model_file).piece_to_id(SPACE)]
    if word.startswith(SPACE):
        return model(model_file).encode(word[1:])
    return model(model_file).encode("\n" + word)[2:]


@cache
def known_pretokens(model_file: str) -> dict[str, bytes]:
    """Encoded pre-tokens of the model, which a worker keeps for its next batches and tasks."""
    return {}


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids) for every row of ``documents``, without begin and end tokens.

    ``model_file`` is a SentencePiece BPE model readable on every executor.  Null and empty texts have
    no ids.  Repeated rows and null ids get a row each; other columns are ignored.
    """
    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        known = known_pretokens(model_file)
        texts = [pretokens(x) for x in batch.column("text").to_pylist()]
        needed = set().union(*texts)
        if len(known) > KEPT_PRETOKENS:
            for word in known.keys() - needed:
                del known[word]
        known |= encode_pretokens(list(needed - known.keys()), model_file)
        ids = [b"".join(map(known.__getitem__, x)) for x in texts]
        offsets = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
        return {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))}

    return map_arrow(documents.select("doc_id", "text"), rows, "doc_id long, ids array<int>")


@cache
def piece_texts(model_file: str) -> pa.Array:
    """The UTF-8 text that each id stands for."""
    pieces = model(model_file)
    return pa.array([bytes([int(x[3:5], 16)]) if pieces.is_byte(i) else b"" if pieces.is_control(i) else x.replace(SPACE, " ").encode()
                     for i, x in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))], pa.binary())


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that the ids stand for; no ids give an empty text."""
    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        ids = batch.column("ids")
        ends = pc.list_value_length(ids).fill_null(0).to_numpy().cumsum()
        offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
        parts = pa.ListArray.from_arrays(offsets, piece_texts(model_file).take(ids.flatten()))
        texts = [x.decode(errors="replace").removeprefix(" ") for x in pc.binary_join(parts, b"").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "ids": ids, "text": texts}

    return map_arrow(encoded.select("doc_id", "ids"), rows, "doc_id long, ids array<int>, text string")
