"""Encode texts into the pieces of a SentencePiece vocabulary, and back.

All distinct words of a batch are joined into one string whose suffixes are
sorted.  A binary search then finds all places of every vocabulary piece at
once; each place is an edge of the word's lattice.  Edges are relaxed in order
of position: a piece may follow another only if byte-pair merging would leave
the two side by side, which exactly one way through a word satisfies.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reviewlens.llm.batches import add_columns, lists
from reviewlens.llm.words import Words, byte_table, find_words, text_slices

SPACE = "▁"
#: Words that a task remembers before it starts afresh.
REMEMBERED = 500_000
_BY_SPACE = byte_table(b" ", lower=False)


@dataclass
class PieceVocabulary:
    """Pieces of a byte-pair vocabulary and how merging builds each of them.

    ``left`` and ``right`` are the two pieces that the last merge joins, -1 for
    single characters; ``rank`` orders the merges.
    """

    pieces: list[str]
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    byte_ids: np.ndarray
    merge_pairs: np.ndarray
    merge_ranks: np.ndarray
    space_runs: list[list[int]]  # ids of the pieces of 0, 1, 2 ... spaces, up to the longest piece of spaces

    @classmethod
    def load(cls, model_file: str) -> PieceVocabulary:
        """Read a ``.model`` file of the byte-pair kind with byte fallback and unchanged text."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        pieces = ["" if i in special else model.id_to_piece(i) for i in range(size)]
        return cls.build(pieces, [model.get_score(i) for i in range(size)], byte_ids)

    @classmethod
    def build(cls, pieces: list[str], scores: list[float], byte_ids: np.ndarray) -> PieceVocabulary:
        if any(SPACE in p[1:] and p.strip(SPACE) for p in pieces):
            raise ValueError("pieces with a space inside are not supported")
        rank = np.unique(-np.array(scores), return_inverse=True)[1].astype(np.int64)
        ids = {p: i for i, p in enumerate(pieces) if p}

        def merged(text: str) -> tuple[list[str], tuple[str, str] | None]:
            """What merging makes of a text, and the last two parts it joined."""
            parts, joined = list(text), None
            while options := [(rank[ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]:
                k = min(options)[1]
                joined = parts[k], parts[k + 1]
                parts[k : k + 2] = ["".join(joined)]
            return parts, joined

        longest = max(len(p) for p in pieces if not p.strip(SPACE))
        # Merging fills runs of spaces from the left with the longest piece.
        space_runs = [[ids[p] for p in merged(SPACE * n)[0]] for n in range(longest + 1)]
        left, right = np.full((2, len(pieces)), -1, np.int64)
        kept = list(pieces)
        pairs = {}
        for piece, i in ids.items():
            if len(piece) == 1 or not piece.strip(SPACE):
                continue
            parts, joined = merged(piece)
            if len(parts) > 1:
                kept[i] = ""  # merging never arrives at this piece
            else:
                left[i], right[i] = ids.get(joined[0], -1), ids.get(joined[1], -1)
            for k in range(1, len(piece)):
                if piece[:k] in ids and piece[k:] in ids:
                    pairs[ids[piece[:k]] << 32 | ids[piece[k:]]] = int(rank[i])
        keys = np.array(sorted(pairs), np.int64)
        return cls(kept, rank, left, right, byte_ids, keys, np.array([pairs[k] for k in keys.tolist()], np.int64), space_runs)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of ``a`` then ``b`` ends with just these two pieces.

        Going back through the merges that built both, the pieces that touched
        at the seam must never have had a merge of their own that came first.
        """
        apart = np.ones(len(a), bool)
        row = np.arange(len(a))
        until = np.full(len(a), np.iinfo(np.int64).max)  # a merge at the seam counts below this rank
        while len(row):
            found = np.minimum(np.searchsorted(self.merge_pairs, a << 32 | b), len(self.merge_pairs) - 1)
            merged = (self.merge_pairs[found] == (a << 32 | b)) & (self.merge_ranks[found] < until)
            apart[row[merged]] = False
            born_a = np.where(self.left[a] >= 0, self.rank[a], -1)
            born_b = np.where(self.left[b] >= 0, self.rank[b], -1)
            go = ~merged & ((born_a >= 0) | (born_b >= 0))
            row, a, b, born_a, born_b = row[go], a[go], b[go], born_a[go], born_b[go]
            # Of equal merges the leftmost comes first, so the last one undone is b's.
            undo_b = born_b >= born_a
            until = np.where(undo_b, born_b + 1, born_a)
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
        return apart


@dataclass
class PieceEncoder:
    """Encodes slices of texts; remembers the words and neighbours it has seen."""

    vocabulary: PieceVocabulary
    _seen: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # sorted word hashes
    _slot: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    _first: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    _flat: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    _pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    _apart: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))

    def __post_init__(self) -> None:
        v = self.vocabulary
        usable = [(p, i) for i, p in enumerate(v.pieces) if p and (len(p) == 1 or p.strip(SPACE))]
        chars = sorted({c for p, _ in usable for c in p})
        # 0 ends a word, 1 is any character that no piece holds; the rest keep their order.
        self._code = np.ones(0x110000, np.uint16)
        self._code[[ord(c) for c in chars]] = np.arange(2, len(chars) + 2)
        self._ids = np.array([i for _, i in usable])
        self._length = np.array([len(p) for p, _ in usable])
        self._longest = -(-int(self._length.max()) // 4) * 4
        low = np.zeros((len(usable), self._longest), np.uint16)
        for row, (p, _) in enumerate(usable):
            low[row, : len(p)] = self._code[[ord(c) for c in p]]
        high = np.where(np.arange(self._longest) < self._length[:, None], low, 0xFFFF)
        self._low, self._high = _packed(low), _packed(high)
        rests = v.space_runs[:-1]
        size = np.array([len(r) for r in rests])
        self._rests = size, np.cumsum(size) - size, np.array([i for r in rests for i in r] or [0])
        self._length_of = np.ones(len(v.pieces) + 1, np.int64)
        self._length_of[self._ids] = self._length

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and how many each text has."""
        words = find_words(texts, _BY_SPACE)
        hashes = words.hashes()
        unit = self._learn(words, hashes)
        # Every word stands behind one space; a text begins with an extra one.
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        offsets = offsets - offsets[0]
        first, full = words.first, np.diff(words.first) > 0
        spaces = words.start - np.r_[0, words.end[:-1]] if len(unit) else np.zeros(0, np.int64)
        spaces[first[:-1][full]] = words.start[first[:-1][full]] - offsets[:-1][full] + 1
        rest = np.diff(offsets)
        rest[full] = offsets[1:][full] - words.end[first[1:][full] - 1]
        rest[~full] += rest[~full] > 0
        # The spaces at a text's end count as a last word without pieces.
        unit, spaces = np.insert(unit, first[1:], -1), np.insert(spaces, first[1:], rest)
        begin = np.where(unit >= 0, self._first[unit], 0)
        size = np.where(unit >= 0, self._first[unit + 1] - begin, 0)
        lone = self.vocabulary.space_runs[1][0]
        split = (unit >= 0) & (self._flat[np.minimum(begin, max(0, len(self._flat) - 1))] == lone) if len(self._flat) else unit >= 0
        begin, size = begin + split, size - split
        spaces = spaces - ((unit >= 0) & ~split)
        longest = len(self.vocabulary.space_runs) - 1
        rest_size, rest_first, rest_flat = self._rests
        rest = spaces % longest
        runs = spaces // longest + rest_size[rest]
        total = runs + size
        at = np.cumsum(total) - total
        out = np.full(int(total.sum()), self.vocabulary.space_runs[longest][0])
        for begin_at, begin_in, count, flat in ((at + runs - rest_size[rest], rest_first[rest], rest_size[rest], rest_flat), (at + runs, begin, size, self._flat)):
            inner = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
            out[np.repeat(begin_at, count) + inner] = flat[np.repeat(begin_in, count) + inner]
        return out.astype(np.int32), np.add.reduceat(total, first[:-1] + np.arange(len(texts))) if len(texts) else total

    def _learn(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Where each word's pieces are remembered, after encoding those not met before."""
        if len(self._seen) > REMEMBERED:
            self._seen, self._slot, self._first, self._flat = self._seen[:0], self._slot[:0], self._first[:1], self._flat[:0]
        new, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self._seen, new)
        fresh = np.ones(len(new), bool)
        if len(self._seen):
            fresh = self._seen[np.minimum(place, len(self._seen) - 1)] != new
        if fresh.any():
            where = where[fresh]
            data = words.data.tobytes()
            flat, size = self._encode_words([data[a:b].decode() for a, b in zip(words.start[where].tolist(), words.end[where].tolist())])
            slots = len(self._first) - 1 + np.arange(len(where))
            self._first = np.r_[self._first, self._first[-1] + np.cumsum(size)]
            self._flat = np.r_[self._flat, flat]
            self._seen, self._slot = np.insert(self._seen, place[fresh], new[fresh]), np.insert(self._slot, place[fresh], slots)
            place = np.searchsorted(self._seen, new)
        return self._slot[place][which] if len(new) else np.zeros(0, np.int64)

    def _encode_words(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of words that each stand behind a space."""
        length = np.array([len(u) for u in units]) + 1
        begin = np.cumsum(length + 1) - length - 1
        raw = np.frombuffer(("\0".join(" " + u for u in units) + "\0").encode("utf-32-le"), np.uint32)
        code = self._code[raw]
        code[raw == ord(SPACE)] = 1  # a literal one is spelled in bytes, so that decoding tells it from a space
        code[begin] = self._code[ord(SPACE)]
        code[begin + length] = 0
        origin = np.repeat(begin, length + 1)
        start, piece = self._edges(code)
        other = np.flatnonzero(code == 1)
        start, piece = np.r_[start, other], np.r_[piece, np.full(len(other), len(self.vocabulary.pieces))]
        end = start + self._length_of[piece]
        depth = end - origin[start]
        order = np.argsort(depth, kind="stable")
        start, piece, end, depth = start[order], piece[order], end[order], depth[order]
        last = np.full(len(code) + 1, -1, np.int64)
        bounds = np.searchsorted(depth, np.arange(1, int(depth[-1]) + 2))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            before = np.where(start[low:high] == end[low:high] - depth[low:high], -1, last[start[low:high]])
            fits = self._may_follow(before, piece[low:high])
            last[end[low:high][fits]] = piece[low:high][fits]
        return self._read_back(last, begin, length, raw)

    def _edges(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, piece id) of every place where a piece occurs, by a suffix array of the text."""
        padded = np.r_[code, np.zeros(self._longest + 4, np.uint16)].astype(np.uint64)
        four = padded[:-3] << np.uint64(48) | padded[1:-2] << np.uint64(32) | padded[2:-1] << np.uint64(16) | padded[3:]
        keys = [four[i : i + len(code)] for i in range(0, self._longest, 4)]
        suffixes = np.lexsort(keys[::-1])  # suffixes that agree on the longest piece's length may tie
        sorted_keys = [k[suffixes] for k in keys]
        low, high = _search(sorted_keys, self._low, after=False), _search(sorted_keys, self._high, after=True)
        count = high - low
        inner = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        return suffixes[np.repeat(low, count) + inner], np.repeat(self._ids, count)

    def _may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """``stay_apart`` through the memory of pairs; word starts and unknown characters fit anything."""
        fits = np.ones(len(piece), bool)
        size = len(self.vocabulary.pieces)
        ask = np.flatnonzero((before >= 0) & (before < size) & (piece < size))
        pairs = before[ask] << 32 | piece[ask]
        if not len(pairs):
            return fits
        near = np.minimum(np.searchsorted(self._pairs, pairs), max(0, len(self._pairs) - 1))
        missing = np.unique(pairs[self._pairs[near] != pairs]) if len(self._pairs) else np.unique(pairs)
        if len(missing):
            if len(self._pairs) > 4 * REMEMBERED:
                self._pairs, self._apart, missing = np.zeros(0, np.int64), np.zeros(0, bool), np.unique(pairs)
            place = np.searchsorted(self._pairs, missing)
            apart = self.vocabulary.stay_apart(missing >> 32, missing & 0xFFFFFFFF)
            self._pairs, self._apart = np.insert(self._pairs, place, missing), np.insert(self._apart, place, apart)
            near = np.searchsorted(self._pairs, pairs)
        fits[ask] = self._apart[near]
        return fits

    def _read_back(self, last: np.ndarray, begin: np.ndarray, length: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow each word's last pieces from its end to its start; unknown characters become bytes."""
        unit, at = np.arange(len(begin)), begin + length
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(unit):
            piece = last[at]
            at = at - self._length_of[piece]
            found.append((unit, at, piece))
            going = at > begin[unit]
            unit, at = unit[going], at[going]
        unit, at, piece = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(at, kind="stable")
        unit, at, piece = unit[order], at[order], piece[order]
        unknown = np.flatnonzero(piece == len(self.vocabulary.pieces))
        if len(unknown):
            spelled = [chr(c).encode() for c in raw[at[unknown]].tolist()]
            size = np.ones(len(piece), np.int64)
            size[unknown] = [len(s) for s in spelled]
            unit, piece = np.repeat(unit, size), np.repeat(piece, size)
            piece[piece == len(self.vocabulary.pieces)] = self.vocabulary.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return piece, np.bincount(unit, minlength=len(begin))


def _packed(codes: np.ndarray) -> list[np.ndarray]:
    """Four 16-bit codes to a 64-bit number, in order."""
    wide = codes.astype(np.uint64)
    return [wide[:, i] << np.uint64(48) | wide[:, i + 1] << np.uint64(32) | wide[:, i + 2] << np.uint64(16) | wide[:, i + 3] for i in range(0, codes.shape[1], 4)]


def _search(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Binary search of many keys at once: the first place not below (or, with ``after``, above) each."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]), np.int64)
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(keys[0]) - 1)
        below, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for key, want in zip(keys, wanted):
            here = key[middle]
            below |= equal & (here < want)
            equal &= here == want
        up = (below | equal if after else below) & (low < high)
        low, high = np.where(up, middle + 1, low), np.where(up | (low >= high), high, middle)
    return low


def encode_pieces(docs: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text") -> DataFrame:
    """Add ``piece_ids``: the ids that the vocabulary's own encoder gives each text.

    A null or empty text has none.  Characters without a piece, and a literal
    U+2581 (which stands for a space inside pieces), are spelled in bytes, so
    ``decode_pieces`` returns every text exactly.  An existing ``piece_ids``
    column is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        encoder = PieceEncoder(sent.value)

        def work(batch: pa.RecordBatch) -> list:
            got = [encoder.encode(texts) for _, texts in text_slices(batch.column(text_col))]
            return [lists(pa.array(np.concatenate([g[0] for g in got])), np.concatenate([g[1] for g in got]))]

        return work

    return add_columns(docs, text_col, T.StructType([T.StructField("piece_ids", T.ArrayType(T.IntegerType()))]), prepare)


def decode_pieces(docs: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "piece_ids", decoded_col: str = "decoded") -> DataFrame:
    """Add the text that piece ids spell; null or no ids give an empty text.

    Null ids, ids outside the vocabulary and special pieces spell nothing;
    bytes that form no character become U+FFFD.  An existing column of the
    name is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        v = sent.value
        spelled = [p.replace(SPACE, " ").encode() for p in v.pieces] + [b""]
        for byte, i in enumerate(v.byte_ids.tolist()):
            spelled[i] = bytes([byte])
        size = np.array([len(s) for s in spelled])
        first, flat = np.cumsum(size) - size, np.frombuffer(b"".join(spelled), np.uint8)

        def text(ids: pa.ListArray) -> list[str]:
            numbers = ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            numbers = np.where((numbers >= 0) & (numbers < len(v.pieces)), numbers, len(v.pieces))
            length = size[numbers]
            ends = np.cumsum(length)
            whole = flat[np.arange(int(length.sum())) + np.repeat(first[numbers] - (ends - length), length)].tobytes()
            counts = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            bounds = np.r_[0, np.r_[0, ends][counts]].tolist()
            return [whole[a:b].removeprefix(b" ").decode(errors="replace") for a, b in zip(bounds, bounds[1:])]

        def work(batch: pa.RecordBatch) -> list:
            ids = batch.column(ids_col)
            return [pa.array([t for at in range(0, len(ids), 500) for t in text(ids.slice(at, 500))], pa.string())]

        return work

    return add_columns(docs, None, T.StructType([T.StructField(decoded_col, T.StringType())]), prepare)
