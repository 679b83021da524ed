"""Byte-level BPE encoding and decoding of whole columns of text.

Each pre-token has a segment tree whose leaves hold, for every token still in
place, the rank of merging it with the next one. The root is the leftmost
merge of lowest rank; a merge changes three leaves and the nodes above them.
The trees of many pre-tokens are kept side by side in arrays, so one array
operation makes one merge in each of them.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlens.llm.text import flat_text, text_slices

NONE = np.iinfo(np.int64).max
# Leaves in one set of trees.
TREE_LEAVES = 1 << 20
# Pre-tokens whose ids a Python process keeps for the next texts.
KNOWN_PIECES = 300_000
# Looking up known pre-tokens costs about the same for any number of texts.
BPE_SLICE_BYTES = 4 << 20
SPACE, LETTER, NUMBER, OTHER = range(4)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Whether each code point is white space, a letter, a number or something else."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[ord(c) for c in "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000"]] = SPACE
    table[0x2000:0x200B] = SPACE
    return table


def piece_starts(data: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Mark the first byte of each pre-token of UTF-8 texts; ``breaks`` marks where texts start and end.

    A pre-token is a run of letters, of numbers or of other signs, with one
    space before it if there is one; the white space left over; or an English
    contraction such as 's or 'll.
    """
    size = len(data)
    kind = _classes()[data]
    lead = (data & 0xC0) != 0x80
    wide = np.flatnonzero(lead & (data >= 0xC0))
    if len(wide):
        length = 2 + (data[wide] >= 0xE0) + (data[wide] >= 0xF0)
        point = (data[wide] & (0x7F >> length)).astype(np.int64)
        for k in range(1, 4):
            more = length > k
            point[more] = point[more] << 6 | data[wide[more] + k] & 0x3F
        for k in range(4):
            more = length > k
            kind[wide[more] + k] = _classes()[point[more]]
    starts = lead.copy()
    starts[1:] &= (kind[1:] != kind[:-1]) | breaks[1:-1]
    # The last white space before a word stands alone, or joins the word if it is a space.
    word = np.flatnonzero(starts & (kind != SPACE) & ~breaks[:-1])
    word = word[kind[word - 1] == SPACE]
    last = word - 1
    while not lead[last].all():
        last = np.where(lead[last], last, last - 1)
    starts[last] = True
    starts[word[data[last] == 32]] = False
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    mark = np.flatnonzero((data == 39) & starts)
    for ending in (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll"):
        own = mark[np.all([padded[mark + 1 + k] == c for k, c in enumerate(ending)], axis=0)]
        own = own[~np.any([breaks[np.minimum(own + 1 + k, size)] for k in range(len(ending))], axis=0)]
        starts[own + 1] = False
        after = own + 1 + len(ending)
        starts[after[after < size]] = True
    return starts


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes and decodes with a byte-level BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocabulary = _byte_letters(), spec["model"]["vocab"]
        self.special = {x["content"].encode(): x["id"] for x in spec["added_tokens"]}
        self.special_split = re.compile(b"|".join(
            re.escape(x) for x in sorted(self.special, key=len, reverse=True)) or b"(?!)")
        size = 1 + max([*vocabulary.values(), *self.special.values()])
        pieces = [b""] * size
        for token, i in vocabulary.items():
            pieces[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            pieces[i] = token
        lengths = np.array([len(x) for x in pieces])
        self.piece_data = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_ends = np.cumsum(lengths)
        self.piece_lengths = lengths
        self.byte_ids = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        pairs = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self._forget()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (right >= 0), self.pair_ranks[at], NONE)

    def _merge_all(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                   leaves: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pre-tokens of at most ``leaves`` bytes, and how many each has."""
        count, depth = len(starts), leaves.bit_length() - 1
        place = np.arange(leaves)
        inside = place < lengths[:, None]
        ids = np.full((count, leaves + 1), -1, np.int32)
        ids[:, :leaves][inside] = self.byte_ids[data[(starts[:, None] + place)[inside]]]
        after = np.tile(np.arange(1, leaves + 2, dtype=np.int32), (count, 1))
        before = np.tile(np.arange(-1, leaves, dtype=np.int32), (count, 1))
        tree = np.full((count, 2 * leaves), NONE)
        ranks = self._ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(count, leaves)
        tree[:, leaves:] = np.where((ranks < NONE) & inside, ranks * leaves + place, NONE)
        for level in range(depth - 1, -1, -1):
            below = tree[:, 2 << level:4 << level]
            tree[:, 1 << level:2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
        ids, after, before, tree = ids.ravel(), after.ravel(), before.ravel(), tree.ravel()
        row = np.flatnonzero(tree[1::2 * leaves] < NONE)
        while len(row):
            own, top = row * (leaves + 1), row * (2 * leaves)
            best = tree[top + 1]
            here = best & (leaves - 1)
            there = after[own + here]
            follows = after[own + there]
            new = self.merged[best >> depth]
            ids[own + here], ids[own + there] = new, -1
            after[own + here] = follows
            before[own + np.minimum(follows, leaves)] = here
            ahead = before[own + here]
            has = ahead >= 0
            ahead = np.where(has, ahead, here)
            ranks = self._ranks(new, ids[own + np.minimum(follows, leaves)])
            forward = np.where(ranks < NONE, ranks * leaves + here, NONE)
            ranks = np.where(has, self._ranks(ids[own + ahead], new), NONE)
            backward = np.where(ranks < NONE, ranks * leaves + ahead, NONE)
            tree[top + leaves + there] = NONE
            tree[top + leaves + ahead] = backward
            tree[top + leaves + here] = forward
            nodes = np.stack([there, here, ahead]) + leaves
            for _ in range(depth):
                nodes >>= 1
                tree[top + nodes] = np.minimum(tree[top + 2 * nodes], tree[top + 2 * nodes + 1])
            row = row[tree[top + 1] < NONE]
        kept = ids.reshape(count, leaves + 1) >= 0
        return ids[kept.ravel()], kept.sum(axis=1)

    def _encode_new(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pre-tokens end to end, and how many each has."""
        data, offsets = flat_text(pieces)
        lengths = np.diff(offsets)
        counts = np.zeros(len(pieces), np.int64)
        found = []
        widths = np.frexp(np.maximum(lengths, 2) - 1)[1]
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            for part in np.array_split(own, 1 + (len(own) << int(width)) // TREE_LEAVES):
                ids, counts[part] = self._merge_all(data, offsets[part], lengths[part], 1 << int(width))
                found.append((part, ids))
        starts = np.cumsum(counts) - counts
        result = np.zeros(counts.sum(), np.int32)
        for part, ids in found:
            result[_spans(starts[part], counts[part])] = ids
        return result, counts

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per pre-token, where its token ids start in ``known_ids`` and how many they are."""
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        at = pc.index_in(pieces, value_set=self.known)
        missing = at.is_null()
        ids, counts = self._encode_new(pieces.filter(missing))
        at = pc.fill_null(at, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        at[missing.to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(counts))
        self.known_starts = np.concatenate([self.known_starts, len(self.known_ids) + np.cumsum(counts) - counts])
        self.known_counts = np.concatenate([self.known_counts, counts])
        self.known_ids = np.concatenate([self.known_ids, ids])
        self.known = pa.concat_arrays([self.known, pieces.filter(missing)])
        return self.known_starts[at], self.known_counts[at]

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.known_ids = np.zeros(0, np.int32)
        self.known_starts = self.known_counts = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and each text's offset in them; nulls are empty.

        Special tokens written out in a text become their id.
        """
        data, offsets = flat_text(texts)
        special = [(m.start(), m.end(), self.special[m[0]]) for m in self.special_split.finditer(data.tobytes())
                   if np.searchsorted(offsets, m.start(), "right") == np.searchsorted(offsets, m.end(), "left")]
        breaks = np.zeros(len(data) + 1, bool)
        breaks[offsets] = True
        for start, end, _ in special:
            breaks[[start, end]] = True
        first = piece_starts(data, breaks)
        for start, end, _ in special:
            first[start + 1:end] = False
        first = np.flatnonzero(first)
        pieces = pa.LargeStringArray.from_buffers(
            len(first), pa.py_buffer(np.append(first, len(data))), pa.py_buffer(data)).dictionary_encode()
        starts, counts = self.encode_pieces(pieces.dictionary)
        codes = pieces.indices.to_numpy()
        starts, counts, ids = starts[codes], counts[codes], self.known_ids
        if special:
            where = np.searchsorted(first, [start for start, _, _ in special])
            starts[where], counts[where] = len(ids) + np.arange(len(special)), 1
            ids = np.concatenate([ids, np.array([i for _, _, i in special], np.int32)])
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ids[_spans(starts, counts)], ends[np.searchsorted(first, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of token ids in UTF-8; bytes that form no character become U+FFFD."""
        lengths = self.piece_lengths[ids]
        data = self.piece_data[_spans(self.piece_ends[ids] - lengths, lengths)].tobytes()
        return data.decode("utf-8", "replace").encode()


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all spans, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, read once in each Python process."""
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Columns ``doc_id`` and ``token_ids``; a null text has no tokens.

    ``vocabulary`` is the path of the tokenizer file on every machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", BPE_SLICE_BYTES):
            ids, offsets = codec(vocabulary).encode(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            yield pa.record_batch([part.column("doc_id"), lists], ["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids array<int>")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Columns ``doc_id`` and ``text`` from ``doc_id`` and ``token_ids``; no ids give empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [codec(vocabulary).decode(np.asarray(x.values) if x.is_valid else np.zeros(0, int))
                     for x in batch.column("token_ids")]
            yield pa.record_batch([batch.column("doc_id"), pa.array([x.decode() for x in texts], pa.string())],
                                  ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, text string")


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Columns ``doc_id``, ``token_ids`` and ``decoded_sha256``, the digest of the text decoded from the ids.

    A null text has no tokens and decodes to an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", BPE_SLICE_BYTES):
            ids, offsets = codec(vocabulary).encode(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            digests = [hashlib.sha256(codec(vocabulary).decode(ids[a:b])).hexdigest() for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch([part.column("doc_id"), lists, pa.array(digests, pa.string())],
                                  ["doc_id", "token_ids", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, token_ids array<int>, decoded_sha256 string")


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text, and keep digests of both steps instead of their output.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (UTF-8). Null and empty
    texts have no tokens; repeated rows stay, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", BPE_SLICE_BYTES):
            ids, offsets = codec(vocabulary).encode(part.column("text"))
            own = [ids[a:b] for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(np.diff(offsets)),
                 pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in own], pa.string()),
                 pa.array([hashlib.sha256(codec(vocabulary).decode(x)).hexdigest() for x in own], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
