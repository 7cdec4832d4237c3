"""Sampled subword segmentation that is reproducible and lossless.

Every text is a lattice of vocabulary pieces.  Forward filtering sums the
probability of all segmentations up to each character; backward sampling then
draws one segmentation from the end.  The draws come from a hash of the row
key, so a row is always cut the same way, wherever it is processed.  Pieces
never cross a word start, so the lattice falls apart into words, and each
distinct word of a batch is filtered once.

Piece probabilities follow Zipf's law over the vocabulary's merge order,
flattened by ``smoothing`` (0: all pieces alike, 1: unflattened).  Characters
outside the vocabulary become byte pieces, so decoding gives back every text.
Defined results: a null text has null pieces; an empty one has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

SPACE = 0x2581                 # the vocabulary's mark for a blank
LITERAL = 0x7FFFFFFF           # stands for that mark where a text itself holds it
LONGEST = 1536                 # characters filtered at once; longer words pass their sums on from part to part
CELLS = 1 << 18                # characters of padded words held at once
ROWS = 512                     # texts handled at once
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SLOTS = 20


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as arrays: small (some hundred kilobytes) and shipped with the task."""

    pieces: list[bytes]        # what each id decodes to
    byte_ids: np.ndarray       # id of each byte piece
    hashes: np.ndarray
    weights: np.ndarray        # probability times GROWTH ** length
    slots: np.ndarray          # hash table: slot -> id, -1 if free
    width: int                 # characters in the longest piece


GROWTH = float(np.exp(2.0))    # keeps products over a word within floating-point range
FALLBACK = float(np.exp(-6.0))


def load_vocabulary(model_file: str, smoothing: float = 0.5) -> Vocabulary:
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces, byte_ids = [], np.zeros(256, np.int32)
    hashes, weights = np.zeros(len(names), np.uint64), np.zeros(len(names))
    slots, width = np.full(1 << _SLOTS, -1, np.int32), 1
    for i, name in enumerate(names):
        if model.is_byte(i):
            byte_ids[int(name[1:-1], 16)] = i
            pieces.append(bytes([int(name[1:-1], 16)]))
            continue
        if model.is_control(i) or model.is_unknown(i):
            pieces.append(b"")
            continue
        pieces.append(name.replace(chr(SPACE), " ").encode())
        codes = [ord(c) for c in name]
        value = 0
        for c in codes:
            value = (value * int(_BASE) + c + 1) % (1 << 64)
        hashes[i], weights[i] = value, (1.0 / (i + 1)) ** smoothing * GROWTH ** len(codes)
        slot = value * int(_MIX) % (1 << 64) >> (64 - _SLOTS)
        while slots[slot] >= 0:
            slot = (slot + 1) % (1 << _SLOTS)
        slots[slot], width = i, max(width, len(codes))
    return Vocabulary(pieces, byte_ids, hashes, weights, slots, width)


def _look_up(vocab: Vocabulary, value: np.ndarray) -> np.ndarray:
    """Ids of the pieces with these hashes, -1 where there is none."""
    slot = ((value * _MIX) >> np.uint64(64 - _SLOTS)).astype(np.int64)
    found = vocab.slots[slot]
    open_ = np.flatnonzero((found >= 0) & (vocab.hashes[found] != value))
    while len(open_):
        slot[open_] = (slot[open_] + 1) % (1 << _SLOTS)
        found[open_] = vocab.slots[slot[open_]]
        open_ = open_[(found[open_] >= 0) & (vocab.hashes[found[open_]] != value[open_])]
    return found


def _filter(vocab: Vocabulary, codes: np.ndarray, lengths: np.ndarray,
            before: np.ndarray = np.ones(1)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward filtering of padded words.

    Returns, for each word and end position, the running share of each piece
    length in the probability of ending there, the piece ids, and the sums at
    all positions.  ``before`` holds the sums at the first positions; only ratios
    between sums of neighbouring positions count.
    """
    n, longest = codes.shape
    width = min(vocab.width, longest)
    ids = np.full((n, longest + 1, width), -1, np.int32)
    total = np.zeros((n, longest + 1))
    total[:, :len(before)] = before
    part = np.zeros((n, longest + 1, width))
    value = np.zeros((n, longest), np.uint64)
    for size in range(1, width + 1):
        starts = longest - size + 1
        value = value[:, :starts] * _BASE + codes[:, size - 1:] + np.uint64(1)
        inside = np.arange(size, longest + 1)[None, :] <= lengths[:, None]
        row, start = np.nonzero(inside)
        ids[row, start + size, size - 1] = _look_up(vocab, value[row, start])
    weight = np.where(ids >= 0, vocab.weights[ids], 0.0)
    weight[:, :, 0] = np.where(ids[:, :, 0] >= 0, weight[:, :, 0], FALLBACK * GROWTH)
    for end in range(len(before), longest + 1):
        size = min(width, end)
        part[:, end, :size] = total[:, end - size:end][:, ::-1] * weight[:, end, :size]
        total[:, end] = part[:, end, :size].sum(1)
        if end % 32 == 0:                               # keep long products within floating-point range
            near = total[:, max(0, end - width):end + 1]
            near /= np.maximum(near.max(1, keepdims=True), 1e-300)
    share = np.cumsum(part, axis=2)
    return share / np.maximum(share[:, :, -1:], 1e-300), ids, total


def _long_word(vocab: Vocabulary, codes: np.ndarray, seed: np.ndarray) -> tuple[list[int], list[int]]:
    """Starts and ids of the sampled pieces of a word of any length.

    Sums are carried from one part to the next, so pieces cross the parts; on the way
    back each part is filtered again, so only one is held.
    """
    parts, carried, lead = [], np.ones(1), 0
    for start in range(0, len(codes), LONGEST):
        parts.append((start - lead, carried))
        piece = codes[None, start - lead:start + LONGEST]
        total = _filter(vocab, piece, np.array([piece.shape[1]]), carried)[2][0]
        lead = min(vocab.width, len(total) - 1)
        carried = total[-lead - 1:]
    left, turn, starts, found = len(codes), 0, [], []
    for first, carried in reversed(parts):
        piece = codes[None, first:first + len(carried) - 1 + LONGEST]
        share, ids, _ = _filter(vocab, piece, np.array([piece.shape[1]]), carried)
        while left - first >= len(carried):
            size = int((share[0, left - first] <= _random(seed, turn)[0]).sum())
            size = min(size, share.shape[2] - 1)
            found.append(int(ids[0, left - first, size]))
            left, turn = left - size - 1, turn + 1
            starts.append(left)
    return starts, found


def _random(seed: np.ndarray, turn: int) -> np.ndarray:
    """Uniform numbers in [0, 1), one per seed."""
    x = seed + np.uint64(turn * int(_BASE) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


def encode_batch(vocab: Vocabulary, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sampled pieces of many texts: all ids in a row, and the offset of each text."""
    rows = [("\x00" + t).encode("utf-32-le") if t else b"" for t in texts]
    sizes = np.array([len(r) // 4 for r in rows])
    codes = np.frombuffer(b"".join(rows), np.uint32).astype(np.uint64)
    if not len(codes):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    begins = np.cumsum(sizes) - sizes
    codes[codes == SPACE] = LITERAL
    codes[codes == 32] = SPACE
    codes[begins[sizes > 0]] = SPACE                    # the blank in front of every text
    blank, line = codes == SPACE, codes == 10
    cut = (blank & ~np.r_[False, blank[:-1]]) | line | np.r_[True, line[:-1]]
    cut[begins[sizes > 0]] = True
    start = np.flatnonzero(cut)
    length = np.diff(np.r_[start, len(codes)])
    row = np.searchsorted(begins, start, "right") - 1
    seed = (seeds[row] + (start - begins[row]).astype(np.uint64) * _MIX) * _BASE
    ids_at = np.full(len(codes), -2, np.int32)          # the piece that starts at a character
    for i in np.flatnonzero(length > LONGEST):
        at, ids = _long_word(vocab, codes[start[i]:start[i] + length[i]], seed[i:i + 1])
        ids_at[start[i] + np.array(at)] = ids
    short = length <= LONGEST
    start, length, seed = start[short], length[short], seed[short]

    value = np.zeros(len(start), np.uint64)             # word hashes, a character at a time
    live = np.arange(len(start))
    for at in range(int(length.max(initial=0))):
        live = live[length[live] > at]
        value[live] = value[live] * _BASE + codes[start[live] + at] + np.uint64(1)
    _, first, word = np.unique(value, return_index=True, return_inverse=True)
    upper, groups = 0, []
    for upper_next in (*range(1, 13), 16, 24, 48, 96, 192, 384, 768, LONGEST):   # short words need no padding
        chosen = np.flatnonzero((length[first] > upper) & (length[first] <= upper_next))
        groups += np.split(chosen, range(CELLS // upper_next, len(chosen), CELLS // upper_next))
        upper = upper_next
    for chosen in groups:
        if not len(chosen):
            continue
        width = length[first[chosen]]
        place = np.arange(int(width.max()))
        grid = codes[np.minimum(start[first[chosen], None] + place, len(codes) - 1)]
        share, ids, _ = _filter(vocab, grid, width)
        number = np.full(len(first), -1)
        number[chosen] = np.arange(len(chosen))
        which = np.flatnonzero(number[word] >= 0)
        left, turn = length[which].copy(), 0
        while len(which):                               # one piece back from the end per turn
            mine = number[word[which]]
            size = (share[mine, left] <= _random(seed[which], turn)[:, None]).sum(1)
            size = np.minimum(size, share.shape[2] - 1)
            piece = ids[mine, left, size]
            left = left - size - 1
            ids_at[start[which] + left] = piece
            live = left > 0
            which, left, turn = which[live], left[live], turn + 1

    spots = np.flatnonzero(ids_at > -2)
    pieces = ids_at[spots]
    count = np.ones(len(spots), np.int64)
    unknown = np.flatnonzero(pieces == -1)              # spelled out in bytes
    spelled = [chr(SPACE if c == LITERAL else 32 if c == SPACE else int(c)).encode() for c in codes[spots[unknown]]]
    count[unknown] = [len(b) for b in spelled]
    out = np.repeat(pieces, count)
    if len(unknown):
        out[out == -1] = vocab.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    ends = np.r_[0, np.cumsum(count)]
    return out, ends[np.searchsorted(spots, np.r_[begins, len(codes)])]


def decode(vocab: Vocabulary, ids: list[int]) -> str:
    return b"".join([vocab.pieces[i] for i in ids])[1:].decode()


def encode_texts(docs: DataFrame, vocab: Vocabulary, key: str = "doc_id", text: str = "text",
                 seed: int = 0, check: bool = True, copy: Column | None = None) -> DataFrame:
    """``docs`` with ``pieces`` (ids) and ``n_pieces``; columns of these names are replaced.

    Rows with equal keys are cut alike, unless ``copy`` tells them apart.

    With ``check``, every text is decoded again and compared; a difference
    ends the job.
    """
    docs = docs.drop("pieces", "n_pieces")
    names = docs.columns
    rows = docs.select(*[F.col(f"`{c}`") for c in names],
                       F.xxhash64(F.lit(seed), F.col(f"`{key}`"), *([] if copy is None else [copy])).alias("_seed"))
    schema = T.StructType([*docs.schema.fields, T.StructField("pieces", T.ArrayType(T.IntegerType())),
                           T.StructField("n_pieces", T.IntegerType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                b = whole.slice(at, ROWS)
                texts = b.column(names.index(text)).to_pylist()
                seeds = b.column(len(names)).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                ids, ends = encode_batch(vocab, texts, seeds)
                if check:
                    values = ids.tolist()
                    for i, t in enumerate(texts):
                        if t and decode(vocab, values[ends[i]:ends[i + 1]]) != t:
                            raise ValueError("pieces do not decode to their text")
                missing = np.array([t is None for t in texts])
                pieces = pa.ListArray.from_arrays(
                    pa.array(ends.astype(np.int32), mask=np.r_[missing, False]), pa.array(ids))
                count = pa.array(np.diff(ends).astype(np.int32), mask=missing)
                yield pa.RecordBatch.from_arrays([*b.columns[:len(names)], pieces, count], [*names, "pieces", "n_pieces"])

    return rows.mapInArrow(encode, schema)
