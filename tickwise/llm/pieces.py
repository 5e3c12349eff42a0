"""SentencePiece BPE encoding and decoding with numpy merge rounds.

A text is cut into segments that no vocabulary piece can span, and every
distinct segment is encoded once per worker. All new segments of a batch merge
together: their symbols lie in one flat array, each round finds the smallest
pair rank of every segment, merges those pairs from the left, and closes the
gaps, until no segment has a mergeable pair.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

SPACE = "\u2581"
NO_RANK = np.iinfo(np.int32).max
CACHED_SEGMENTS = 300_000
SEGMENTS_PER_ROUND_SET = 50_000
#: Characters of the texts that are split into segments at a time; a longer text stands alone.
CHARS_PER_SPLIT = 1_000_000


def default_model() -> str:
    """The BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceModel:
    """Vocabulary, merge table and segment cache of one BPE model with byte fallback.

    The model must keep white space as it is and put one space in front of a
    text (identity normalisation with a dummy prefix); others are refused.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=path)
        if library.normalize("\ufb01  x ") != f"{SPACE}\ufb01{SPACE}{SPACE}x{SPACE}":
            raise ValueError(f"{path} normalises texts; only identity models with a leading space are supported")
        size = library.get_piece_size()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        self.bytes_from = next(i for i in range(size) if library.is_byte(i))
        normal = {p: i for i, p in enumerate(self.pieces)
                  if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}
        self._texts = [p.replace(SPACE, " ") if p in normal else "" for p in self.pieces]
        self._silent = [library.is_control(i) for i in range(size)]
        self._texts[library.unk_id()] = " \u2047 "
        symbols = dict(normal)
        for piece in normal:
            for char in piece:
                symbols.setdefault(char, len(self.pieces) + len(symbols))
        self._width = max(symbols.values()) + 1
        self._of_char = np.full(0x110000, -1, np.int64)
        for text, symbol in symbols.items():
            if len(text) == 1:
                self._of_char[ord(text)] = symbol
        self._build_pairs(library, normal, symbols)
        self._neighbours = np.array(sorted({ord(a) << 21 | ord(b) for p in normal for a, b in zip(p, p[1:])}), np.int64)
        joined = "".join(p for p in normal if len(p) > 1)
        breaks = "" if "\n" in joined else "\n"
        runs_end = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in normal)
        self._segments = re.compile(
            f"{SPACE}+[^{SPACE}{breaks}]*|[^{SPACE}{breaks}]+" + (f"|{breaks}+" if breaks else "")
            if runs_end else r"(?s).+").findall
        self._known: dict[str, bytes] = {}
        self._space_block = self._find_space_block()

    def _build_pairs(self, library, normal: dict[str, int], symbols: dict[str, int]) -> None:
        scores = sorted({-library.get_score(i) for i in normal.values()})
        rank_of_score = {s: r for r, s in enumerate(scores)}
        rank = {i: rank_of_score[-library.get_score(i)] for i in normal.values()}
        found = [(symbols[p[:k]] * self._width + symbols[p[k:]], rank[i], i)
                 for p, i in normal.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols]
        table = np.array(sorted(found), np.int64).reshape(-1, 3)
        self._keys, self._ranks, self._merged = table[:, 0], table[:, 1].astype(np.int32), table[:, 2]
        # After a merge of one of these ranks another pair may come first, so only the leftmost is merged.
        self._alone = np.zeros(len(scores) + 1, bool)
        counts = np.bincount(list(rank.values()), minlength=len(scores) + 1)
        self._alone[counts > 1] = True
        for key, new, _ in found:
            for part in divmod(key, self._width):
                if part in rank and new <= rank[part]:
                    self._alone[rank[part]] = True

    def _find_space_block(self) -> int:
        """Length of the blocks into which a long run of spaces falls from the left, or 0."""
        longest = max((len(p) for p in self.pieces if set(p) == {SPACE}), default=1)
        self._space_block = 0
        whole = self._merge([SPACE * (longest * 3 + 1)])[0]
        blocks = [len(self.pieces[i]) for i in np.frombuffer(whole, np.int32)]
        return longest if longest > 1 and blocks[:3] == [longest] * 3 else 0

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left * self._width + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        known = (self._keys[at] == keys) & (left < self._width) & (right < self._width)
        return np.where(known, self._ranks[at], NO_RANK), np.where(known, self._merged[at], -1)

    def _merge(self, segments: list[str]) -> list[bytes]:
        """Ids of each non-empty segment, as 32-bit integers."""
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        chars = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbol = self._of_char[chars]
        symbol = np.where(symbol < 0, self._width + chars, symbol)
        ends = np.cumsum(lengths)
        # Two characters that are neighbours in no piece always stay apart, so each side merges on its own.
        pairs = chars[:-1] << 21 | chars[1:]
        at = np.minimum(np.searchsorted(self._neighbours, pairs), len(self._neighbours) - 1)
        apart = self._neighbours[at] != pairs
        apart[ends[:-1] - 1] = True
        word = np.r_[0, np.cumsum(apart)]
        place = np.arange(len(symbol))
        rank = np.full(len(symbol), NO_RANK, np.int32)
        target = np.full(len(symbol), -1, np.int64)
        inside = np.flatnonzero(~apart)
        rank[inside], target[inside] = self._look_up(symbol[inside], symbol[inside + 1])
        finished = []
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            least = np.minimum.reduceat(rank, starts)
            if (done := least == NO_RANK).any():
                keep = np.repeat(~done, sizes)
                finished.append((place[~keep], symbol[~keep]))
                symbol, word, place, rank, target = (x[keep] for x in (symbol, word, place, rank, target))
                sizes, least = sizes[~done], least[~done]
                if not len(symbol):
                    break
            hits = np.flatnonzero(rank == np.repeat(least, sizes))
            first = np.r_[True, word[hits[1:]] != word[hits[:-1]]]
            # In a row of overlapping hits every second one is merged, beginning with the leftmost.
            row = first | np.r_[True, np.diff(hits) > 1]
            number = np.arange(len(hits))
            even = (number - np.maximum.accumulate(np.where(row, number, 0))) % 2 == 0
            hits = hits[even & (first | ~self._alone[rank[hits]])]
            symbol[hits] = target[hits]
            keep = np.ones(len(symbol), bool)
            keep[hits + 1] = False
            at = hits - np.arange(len(hits))  # positions after the gaps close
            symbol, word, place, rank, target = (x[keep] for x in (symbol, word, place, rank, target))
            changed = np.r_[at, at[at > 0] - 1]
            follow = np.minimum(changed + 1, len(symbol) - 1)
            paired = (word[follow] == word[changed]) & (follow > changed)
            rank[changed[~paired]] = NO_RANK
            changed, follow = changed[paired], follow[paired]
            rank[changed], target[changed] = self._look_up(symbol[changed], symbol[follow])
        place = np.concatenate([p for p, _ in finished])
        order = np.argsort(place)
        symbol = np.concatenate([s for _, s in finished])[order]
        cuts = np.searchsorted(place[order], np.r_[0, ends]).tolist()
        found = [symbol[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        if symbol.max() >= len(self.pieces):
            found = [self._with_bytes(f) if f.max() >= len(self.pieces) else f for f in found]
        return [f.astype(np.int32).tobytes() for f in found]

    def _with_bytes(self, ids: np.ndarray) -> np.ndarray:
        """The ids, with characters that have no piece replaced by the pieces of their bytes."""
        size = len(self.pieces)
        return np.array(list(chain.from_iterable((i,) if i < size else self._bytes_of(i) for i in ids.tolist())))

    def _bytes_of(self, symbol: int) -> list[int]:
        char = chr(symbol - self._width) if symbol >= self._width else chr(int(np.flatnonzero(self._of_char == symbol)[0]))
        return [self.bytes_from + b for b in char.encode()]

    def _split(self, text: str) -> list[str]:
        parts = self._segments(SPACE + text.replace(" ", SPACE))
        block = self._space_block
        if block and SPACE * (2 * block) in text.replace(" ", SPACE):
            cut = []
            for part in parts:
                spaces = len(part) - len(part.lstrip(SPACE))
                blocks = max(0, (spaces - 1) // block)
                cut += [SPACE * block] * blocks + [part[blocks * block:]]
            parts = cut
        return parts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; an empty text has none."""
        return [ids for a, b in slices([len(t) for t in texts]) for ids in self._encode_some(texts[a:b])]

    def forget(self) -> None:
        """Drop the remembered segments. Spark keeps a worker for later tasks, which may need the memory for other work."""
        self._known = {}

    def _encode_some(self, texts: list[str]) -> list[np.ndarray]:
        split = [self._split(t) if t else [] for t in texts]
        if len(self._known) > CACHED_SEGMENTS:
            self._known = {}
        new = list(set(chain.from_iterable(split)).difference(self._known))
        for k in range(0, len(new), SEGMENTS_PER_ROUND_SET):
            some = new[k:k + SEGMENTS_PER_ROUND_SET]
            self._known.update(zip(some, self._merge(some)))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, s)), np.int32) for s in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; invalid bytes become U+FFFD, as the sentencepiece library has it."""
        ids = np.asarray(ids, np.int64)
        while len(ids) and self._silent[ids[0]]:
            ids = ids[1:]
        is_byte = (ids >= self.bytes_from) & (ids < self.bytes_from + 256)
        texts = self._texts
        if not is_byte.any():
            text = "".join(map(texts.__getitem__, ids.tolist()))
        else:
            edges = np.flatnonzero(np.r_[True, is_byte[1:] != is_byte[:-1], True])
            text = "".join(
                _text_of_bytes(bytes((ids[a:b] - self.bytes_from).tolist())) if is_byte[a]
                else "".join(map(texts.__getitem__, ids[a:b].tolist()))
                for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()))
        return text[1:] if len(ids) and self.pieces[ids[0]][:1] == SPACE else text


def slices(lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Bounds of neighbouring rows that have up to ``CHARS_PER_SPLIT`` characters together."""
    start, total = 0, 0
    for k, length in enumerate(lengths):
        if k > start and total + length > CHARS_PER_SPLIT:
            yield start, k
            start, total = k, 0
        total += length
    if start < len(lengths):
        yield start, len(lengths)


def _text_of_bytes(raw: bytes) -> str:
    """UTF-8 text in which each byte that belongs to no character becomes one U+FFFD."""
    try:
        return raw.decode()
    except UnicodeDecodeError as error:
        return raw[:error.start].decode() + "\ufffd" + _text_of_bytes(raw[error.start + 1:])


@functools.lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """One model per Python worker."""
    return PieceModel(path)


def decode_column(ids: Column | str, model: str) -> Column:
    """Text of an array of piece ids; null and empty arrays give an empty text."""

    @F.pandas_udf(StringType())
    def decode(rows: pd.Series) -> pd.Series:
        known = load_model(model)
        return pd.Series([known.decode(r) if r is not None else "" for r in rows], dtype=object)

    return decode(ids)


def encode_texts(df: DataFrame, model: str, text: str = "text", ids: str = "piece_ids", decoded: str | None = None) -> DataFrame:
    """Add the piece ids of a text column and, if ``decoded`` names a column, the text that they decode to.

    Null and empty texts have no ids and decode to an empty text. Rows and all
    other columns stay; columns that already have the new names are replaced.
    Results leave a worker slice by slice, so it never holds those of a whole batch.
    """
    kept = df.drop(ids, decoded) if decoded else df.drop(ids)
    schema = StructType([*kept.schema.fields, StructField(ids, ArrayType(IntegerType()))])
    if decoded:
        schema = schema.add(decoded, StringType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_model(model)
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch.column(text)), 0).to_pylist()
            for start, end in slices(lengths):
                part = batch.slice(start, end - start)
                found = known.encode([t or "" for t in part.column(text).to_pylist()])
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                columns = [*part.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))]
                if decoded:
                    columns.append(pa.array(map(known.decode, found), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)
        known.forget()

    return kept.mapInArrow(encode, schema)


def decode_texts(df: DataFrame, model: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the text of a column of piece ids. Rows and all other columns stay."""
    return df.withColumn(text, decode_column(F.col(ids), model))
