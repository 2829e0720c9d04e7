"""SentencePiece encoding and decoding for BPE models, by matching the vocabulary against a suffix array.

The distinct words of a batch are joined into one text and its suffixes sorted. A
binary search finds the range of suffixes that start with each piece, which gives every
place where a piece can stand: edges between two positions. They are sorted by where
they end and relaxed in that order. In BPE exactly one piece can end at a position: the
one that merging would leave standing beside the piece that ends where it starts.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nutriseg.llm.rows import text_slices, texts_of
from nutriseg.llm.vocabulary import tokenizer_path
from nutriseg.sources.tables import read_table

SPACE = "▁"
END = b"\xfe"  # between words; no UTF-8 text holds it
MARKS = ".,;:!?)\"'|$#&%*"
BATCH_WORDS = 50_000  # matched at a time; more no longer fit the processor's cache
ENCODED = "doc_id long, ids binary, decoded string"


class PieceModel:
    """The pieces of a model, which pairs of them merge, and how each was merged last."""

    def __init__(self, path: str, cache_bytes: int = 112 << 20):
        self.library = SentencePieceProcessor(model_file=path)
        m = self.library
        every = range(m.get_piece_size())
        self.byte_ids = np.array([m.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in every if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))]
        self.names = {m.id_to_piece(i): i for i in plain}
        # Pieces are compared by rank: the lower, the earlier its merge.
        self.ids = np.array(sorted(plain, key=lambda i: (-m.get_score(i), i)))
        pieces = [m.id_to_piece(int(i)) for i in self.ids]
        rank = {p: r for r, p in enumerate(pieces)}
        self.unknown = len(pieces)
        # Words meet at a space mark unless a piece has one behind another character, and end
        # before a punctuation mark that no piece has behind a letter.
        by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        behind = {b for p in pieces for a, b in zip(p, p[1:]) if a.isalpha()}
        marks = re.escape("".join(c for c in MARKS if c not in behind) or SPACE)
        letters = rf"{SPACE}*[^{SPACE}{marks}]*[^\W\d_](?=[{marks}])"
        self.parts = re.compile(f"{letters}|{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if by_word else r"(?s:.+)")
        pairs = sorted(
            (rank[p[:i]] * (self.unknown + 1) + rank[p[i:]], r)
            for p, r in rank.items()
            for i in range(1, len(p))
            if p[:i] in rank and p[i:] in rank
        )
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        own = np.arange(self.unknown + 1)
        self.left, self.right = own.copy(), own.copy()
        reachable = np.array([len(p) == 1 for p in pieces] + [True])
        by_piece: dict[int, list[tuple[int, int]]] = {}
        for key, r in pairs:
            by_piece.setdefault(r, []).append(divmod(key, self.unknown + 1))
        lengths = np.array([len(p) for p in pieces])
        for size in range(2, int(lengths.max()) + 1):
            rows = [(r, a, b) for r in np.flatnonzero(lengths == size).tolist() for a, b in by_piece.get(r, ()) if reachable[a] and reachable[b]]
            if rows:
                r, a, b = np.array(rows).T
                fits = self.adjacent(a, b, ignore=r)
                self.left[r[fits]], self.right[r[fits]], reachable[r[fits]] = a[fits], b[fits], True
        self.raw = [p.replace(SPACE, " ").encode() for p in pieces]
        self.sizes = np.array([*map(len, self.raw), 0])
        self.usable = np.flatnonzero(reachable[:-1])
        # Pieces in blocks of eight bytes, each block a number, and the bits of it that count.
        self.width = -(-int(self.sizes.max()) // 8) * 8
        block = lambda fill: np.array([fill(self.raw[i]).ljust(self.width, b"\0") for i in self.usable], f"S{self.width}")
        numbers = lambda strings: strings.view(np.uint8).reshape(len(strings), -1).view(">u8").astype(np.uint64).T.copy()
        self.blocks, self.masks = numbers(block(lambda raw: raw)), numbers(block(lambda raw: b"\xff" * len(raw)))
        self.bytes_of = {int(i): r for i, r in zip(self.ids, self.raw)} | {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.cache_bytes, self.used, self.words = cache_bytes, 0, {}

    def adjacent(self, a: np.ndarray, b: np.ndarray, ignore: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves pieces ``a`` and ``b`` standing beside each other.

        Undoes their merges from the latest back. If at any time the pieces at the seam
        would have merged before the merge just undone, the pair cannot stand. With
        ``ignore``, the merge of the two whole pieces into that piece does not count.
        """
        a, b = a.copy(), b.copy()
        stands = np.ones(len(a), bool)
        until = np.full(len(a), self.unknown + 1)
        active = np.arange(len(a))
        while len(active):
            x, y = a[active], b[active]
            key = x * (self.unknown + 1) + y
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            joined = np.where(self.pairs[at] == key, self.merged[at], self.unknown + 1)
            if ignore is not None:
                joined = np.where(joined == ignore[active], self.unknown + 1, joined)
            early = joined < until[active]
            stands[active[early]] = False
            leaf_x, leaf_y = self.right[x] == x, self.left[y] == y
            undo_x = ~leaf_x & (leaf_y | (x > y))
            until[active] = np.where(undo_x, x, y + (x != y))
            a[active], b[active] = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
            active = active[~early & ~(leaf_x & leaf_y)]
        return stands

    def edges(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a piece can stand in ``text``: where it starts, and its rank.

        Suffixes are sorted by their first eight bytes. A longer piece's range is that of its
        first eight bytes, and the others are compared there.
        """
        padded = text + bytes(self.width + 16 - len(text) % 8)
        heads = np.empty(len(padded) - 8, np.uint64)
        for i in range(8):
            heads[i::8] = np.frombuffer(padded, ">u8", len(heads) // 8, i)
        order = np.argsort(heads[: len(text)])
        ranked = heads[order]
        low = np.searchsorted(ranked, self.blocks[0])
        found = np.searchsorted(ranked, self.blocks[0] | ~self.masks[0], "right") - low
        piece = np.repeat(np.arange(len(found)), found)
        start = order[np.repeat(low - np.cumsum(found) + found, found) + np.arange(len(piece))]
        fits = np.ones(len(piece), bool)
        long = np.flatnonzero(self.masks[1:2].any(0)[piece]) if len(self.masks) > 1 else piece[:0]
        for i in range(1, len(self.masks)):
            fits[long] &= (heads[start[long] + 8 * i] & self.masks[i][piece[long]]) == self.blocks[i][piece[long]]
        return start[fits], self.usable[piece[fits]]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as little-endian unsigned 32-bit integers."""
        raw = [w.replace(SPACE, " ").encode() for w in words]
        text = END.join(raw) + END
        lengths = np.array([len(w) for w in raw])
        first = np.cumsum(lengths + 1) - lengths - 1
        base = np.repeat(first, lengths + 1)
        start, piece = self.edges(text)
        # Characters outside the vocabulary never merge; they become bytes in the end.
        octets = np.frombuffer(text, np.uint8)
        heads = np.flatnonzero(((octets & 0xC0) != 0x80) & (octets != END[0]))
        lone = np.zeros(len(text) + 1, bool)
        lone[heads] = True
        wide = np.array([1, 2, 3, 4])[np.digitize(octets, [0xC0, 0xE0, 0xF0])]
        lone[start[self.sizes[piece] == wide[start]]] = False
        odd = np.flatnonzero(lone)
        start = np.concatenate([start, odd])
        piece = np.concatenate([piece, np.full(len(odd), self.unknown)])
        end = start + np.where(piece == self.unknown, wide[start], self.sizes[piece])
        depth = end - base[start]
        order = np.argsort(depth.astype(np.min_scalar_type(int(depth.max(initial=0)))), kind="stable")
        start, piece, end, depth = start[order], piece[order], end[order], depth[order]
        last = np.full(len(text) + 1, -1)
        origin = np.zeros(len(text) + 1, np.int64)
        cuts = np.flatnonzero(np.diff(depth, prepend=-1, append=-1)).tolist()
        for a, b in zip(cuts, cuts[1:]):
            s, p, e = start[a:b], piece[a:b], end[a:b]
            before = last[s]
            opens = s == base[s]
            stands = opens | (before >= 0)
            inner = np.flatnonzero(stands & ~opens)
            stands[inner] = self.adjacent(before[inner], p[inner])
            last[e[stands]], origin[e[stands]] = p[stands], s[stands]
        floor, at = first[lengths > 0], (first + lengths)[lengths > 0]
        taken = []
        while len(at):
            taken.append((origin[at], last[at]))
            on = origin[at] > floor
            floor, at = floor[on], origin[at][on]
        start, piece = map(np.concatenate, zip(*taken)) if taken else (first[:0], first[:0])
        order = np.argsort(start)
        start, piece = start[order], piece[order]
        # One id for each piece, or one for each byte of a character outside the vocabulary.
        n = np.where(piece == self.unknown, wide[start], 1)
        octet = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        piece = np.repeat(piece, n)
        ids = np.where(piece == self.unknown, self.byte_ids[octets[octet]], np.append(self.ids, 0)[piece]).astype("<u4").tobytes()
        cuts = [*np.searchsorted(octet, first, "left").tolist(), len(octet)]
        return [ids[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, each distinct word encoded once; at most ``cache_bytes`` of words are remembered."""
        if self.used > self.cache_bytes:
            self.used, self.words = 0, {}
        marked = [self.library.normalize(t) for t in texts]
        words = [self.parts.findall(t) for t in marked]
        new = list(set().union(*words).difference(self.words))
        for i in range(0, len(new), BATCH_WORDS):
            part = new[i : i + BATCH_WORDS]
            for word, ids in zip(part, self.encode_words(part)):
                self.words[word] = ids
                self.used += 200 + len(word) + len(ids)
        ids = self.words.__getitem__
        return [b"".join(map(ids, w)) for w in words]

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for, without the space the model puts in front."""
        raw = b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return raw.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=2)
def piece_model(name: str, folder: str | None) -> PieceModel:
    """The model of this Python process for a vocabulary file."""
    return PieceModel(tokenizer_path(name, folder))


def encode_pieces(docs: DataFrame, model: str, folder: str | None = None) -> DataFrame:
    """Encode every whole text, without begin or end pieces, and decode the ids again.

    Returns ``doc_id, ids, decoded``, one row for each input row: ids are little-endian
    unsigned 32-bit integers. ``decoded`` equals the text unless the model's
    normalisation changes it. A null text counts as empty and has no ids. Repeated and
    null ids keep their rows; other columns are not read.
    """

    def run(batches):
        pieces = piece_model(model, folder)
        for part in text_slices(batches):
            ids = pieces.encode(texts_of(part.column("text")))
            columns = [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(pieces.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of all documents' piece ids, and a checksum of the text decoded from them."""
    encoded = encode_pieces(read_table(spark, tables_dir, "documents"), "piece_bpe_32k.model")
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.encode("decoded", "UTF-8")).alias("decoded_crc32"),
    )
