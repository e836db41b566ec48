"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

No piece of the vocabulary joins a letter to a following space mark, so a text
falls into words that merge independently. The distinct words of a batch lie
in one flat symbol array. Each round finds the best pair of every word,
merges its leftmost occurrences at once, and compacts the array; words without
a pair left drop out.

Rounds grow with the length of a word, so long words (runs of spaces, encoded
data, scripts without spaces) are first cut where no merge can reach across.
Merges happen in order of rank, then from left to right, on both sides of a cut
alike. So whether one crosses it depends only on the two symbols beside it, and
merging these two alone shows it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# A run of space marks with the other characters after it.
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Words remembered by a worker between batches; beyond it, it starts anew.
REMEMBERED_WORDS = 100_000
# Characters of a word merged in one piece; longer ones are cut.
LONG_WORD = 64
# Texts split into words at once.
TEXTS_AT_ONCE = 100
NEVER = np.iinfo(np.int64).max
_loaded: dict[str, "PieceModel"] = {}


class PieceModel:
    """Merge tables of a BPE model with byte fallback and identity normalisation."""

    def __init__(self, data: bytes):
        reader = sentencepiece.SentencePieceProcessor(model_proto=data)
        size = reader.get_piece_size()
        special = {i for i in range(size) if reader.is_control(i) or reader.is_unknown(i)}
        self.bytes_at = {int(reader.id_to_piece(i)[1:-1], 16): i for i in range(size) if reader.is_byte(i)}
        if len(self.bytes_at) != 256:
            raise ValueError("the model has no byte fallback")
        pieces = {reader.id_to_piece(i): i for i in range(size)
                  if i not in special and not reader.is_byte(i)}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece joins words")
        # Symbols beyond the vocabulary: characters that occur only inside pieces.
        symbols = dict(pieces)
        for char in sorted({c for p in pieces for c in p}):
            symbols.setdefault(char, size + len(symbols))
        self.neighbours = {p[k:k + 2] for p in pieces for k in range(len(p) - 1)}
        self.other = size + len(symbols) + 1
        self.char_symbol = np.full(0x110000, self.other, np.int32)
        for piece, i in symbols.items():
            if len(piece) == 1:
                self.char_symbol[ord(piece)] = i
        scores = {p: reader.get_score(i) for p, i in pieces.items()}
        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        splits = [(symbols[p[:k]] << 32 | symbols[p[k:]], order[scores[p]], i, p[:k], p[k:])
                  for p, i in pieces.items() for k in range(1, len(p))
                  if p[:k] in symbols and p[k:] in symbols]
        splits.sort(key=lambda s: s[0])
        self.pair_keys = np.array([s[0] for s in splits], np.int64)
        self.pair_ranks = np.array([s[1] for s in splits], np.int64)
        self.pair_merged = np.array([s[2] for s in splits], np.int64)
        # A merge may run at all places at once unless its piece takes part in
        # a merge that is as good or better, which would have to come first.
        self.one_by_one = np.zeros(len(order) + 1, bool)
        for _, rank, _, left, right in splits:
            for part in (left, right):
                if len(part) > 1 and rank <= order[scores[part]]:
                    self.one_by_one[order[scores[part]]] = True
        self.surface = [reader.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for value, i in self.bytes_at.items():
            self.surface[i] = bytes([value])
        self.is_byte = np.zeros(size, bool)
        self.is_byte[list(self.bytes_at.values())] = True
        for i in special:
            self.surface[i] = " ⁇ ".encode() if reader.is_unknown(i) else b""
        self.size = size
        self.lengths = np.ones(self.other, np.int64)
        self.lengths[list(symbols.values())] = [len(s) for s in symbols]
        self.words: dict[str, bytes] = {}
        self.cuts: dict[str, list[str]] = {}

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words after every merge, and the word of each symbol."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.char_symbol[codes].astype(np.int64)
        # Characters that no piece has keep their code, for the byte fallback.
        symbols = np.where(symbols == self.other, self.other + codes, symbols)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        while len(symbols):
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.searchsorted(self.pair_keys, keys).clip(max=len(self.pair_keys) - 1)
            known = (self.pair_keys[at] == keys) & (word[:-1] == word[1:])
            ranks = np.append(np.where(known, self.pair_ranks[at], NEVER), NEVER)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(ranks, starts)
            of_symbol = np.repeat(best, lengths)
            finished = of_symbol == NEVER
            if finished.any():
                done_symbols.append(symbols[finished])
                done_words.append(word[finished])
            hit = (ranks == of_symbol) & ~finished
            places = np.flatnonzero(hit)
            if len(places):
                run = np.flatnonzero(np.append(True, np.diff(places) != 1))
                in_run = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
                first = np.append(True, word[places[1:]] != word[places[:-1]])
                places = places[np.where(self.one_by_one[ranks[places]], first, in_run % 2 == 0)]
                symbols[places] = self.pair_merged[at[places]]
                finished[places + 1] = True
            symbols, word = symbols[~finished], word[~finished]
        if not done_symbols:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, as the bytes of an int array."""
        symbols, word = self._merge(words)
        ends = np.searchsorted(word, np.arange(len(words) + 1))
        data, bounds = symbols.astype("<i4").tobytes(), (4 * ends).tolist()
        self.words.update((w, data[a:b]) for w, a, b in zip(words, bounds, bounds[1:]))
        for i in np.unique(word[symbols >= self.size]).tolist():
            ids = [x for s in symbols[ends[i]:ends[i + 1]].tolist() for x in self._plain(s)]
            self.words[words[i]] = np.array(ids, "<i4").tobytes()

    def _plain(self, symbol: int) -> list[int]:
        """Ids of a symbol; one outside the vocabulary becomes its UTF-8 bytes."""
        if symbol < self.size:
            return [symbol]
        char = (chr(symbol - self.other) if symbol >= self.other
                else chr(int(np.flatnonzero(self.char_symbol == symbol)[0])))
        return [self.bytes_at[b] for b in char.encode("utf-8", "surrogatepass")]

    def _symbols_of(self, parts: list[str]) -> list[list[str]]:
        """The text of each part's symbols after every merge."""
        fresh = list(set(parts).difference(self.cuts))
        if fresh:
            symbols, part = self._merge(fresh)
            ends = np.cumsum(self.lengths[symbols]).tolist()
            joined, found = "".join(fresh), [[] for _ in fresh]
            for i, a, b in zip(part.tolist(), [0, *ends], ends):
                found[i].append(joined[a:b])
            self.cuts.update(zip(fresh, found))
        return [self.cuts[p] for p in parts]

    def _cut(self, word: str) -> list[str]:
        """A long word as parts that merge independently."""
        places = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.neighbours]
        parts = []
        for a, b in zip([0, *places], [*places, len(word)]):
            parts += [word[a:b]] if b - a <= LONG_WORD else self._cut_between_symbols(word[a:b])
        return parts

    def _cut_between_symbols(self, part: str) -> list[str]:
        """The symbols of a part of any length, settled block by block.

        Where the last symbol so far would merge into the next block, it is
        merged anew together with that block.
        """
        if len(self.cuts) > REMEMBERED_WORDS:
            self.cuts.clear()
        blocks = [part[i:i + LONG_WORD] for i in range(0, len(part), LONG_WORD)]
        merged = self._symbols_of(blocks)
        # Most of what the steps below ask for, merged at once.
        meeting = [[a[-1], b[0]] for a, b in zip(merged, merged[1:])]
        joined = self._symbols_of(["".join(m) for m in meeting])
        self._symbols_of([m[0] + b for m, j, b in zip(meeting, joined, blocks[1:]) if j != m])
        settled: list[str] = []
        for block, symbols in zip(blocks, merged):
            while settled and self._symbols_of([settled[-1] + symbols[0]])[0] != [settled[-1], symbols[0]]:
                block = settled.pop() + block
                symbols = self._symbols_of([block])[0]
            settled += symbols
        return settled

    def _split(self, text: str) -> list[str]:
        """The parts of a text that merge independently."""
        words = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        if max(map(len, words), default=0) <= LONG_WORD:
            return words
        return [part for word in words for part in (self._cut(word) if len(word) > LONG_WORD else [word])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without begin or end ids."""
        split = [self._split(t) for t in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        fresh = set().union(*split).difference(self.words)
        if fresh:
            self._learn(list(fresh))
        known = self.words.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), "<i4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character become U+FFFD one by one."""
        raw = b"".join(map(self.surface.__getitem__, ids.tolist()))
        if len(ids) and self.surface[ids[0]][:1] == b" " and not self.is_byte[ids[0]]:
            raw = raw[1:]
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return _lenient(raw)


def _lenient(raw: bytes) -> str:
    """Decode UTF-8 with one U+FFFD for every byte that is part of no character."""
    out, i = [], 0
    while i < len(raw):
        for width in (1, 2, 3, 4):
            try:
                out.append(raw[i:i + width].decode())
                break
            except UnicodeDecodeError:
                continue
        else:
            out.append("�")
            width = 1
        i += width
    return "".join(out)


def _model(path: str, data: bytes) -> PieceModel:
    """The worker's model, loaded once from the file's content."""
    if path not in _loaded:
        _loaded[path] = PieceModel(data)
    return _loaded[path]


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the piece ids of every text, as an array of int.

    The result equals the sentencepiece library's own encoding. Null and empty
    texts have no ids. All rows and other columns stay; a column named like
    ``ids`` is replaced. ``model_path`` is read by the driver and sent along.
    """
    model = _shared(docs, model_path)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            tables, found = _model(model_path, model.value), []
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                found += tables.encode(batch.slice(i, TEXTS_AT_ONCE).to_pylist())
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, "<i4"), *found]))

    return docs.withColumn(ids, F.arrow_udf(encode, "array<int>")(F.col(text)))


def decode_pieces(docs: DataFrame, model_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add ``text``, what the ids of every row stand for; null ids give ''."""
    model = _shared(docs, model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            tables = _model(model_path, model.value)
            values, ends = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_numpy()
            yield pa.array([tables.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return docs.withColumn(text, F.arrow_udf(decode, "string")(F.col(ids)))


def _shared(docs: DataFrame, model_path: str):
    with open(model_path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())
