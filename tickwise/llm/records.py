"""Token ids in length-delimited binary record files with checksums and an offset index.

One file holds the records of one range of ids in ascending order. A record is

    length      8 bytes, little-endian: size of the payload
    length sum  4 bytes: masked CRC-32 of the length field
    payload     8 bytes document id, 1 byte width of a token id (2 or 4), the token ids
    payload sum 4 bytes: masked CRC-32 of the payload
    end         1 byte, a line feed

The masking rotates the checksum and adds a constant, so that a checksum of
data that itself holds checksums stays useful. Spark's own text writer stores
the records, which gives atomic commits on any file system Spark can reach.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import operator
import os
import string
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

HEAD = struct.Struct("<QI")
BODY = struct.Struct("<qB")
SUM = struct.Struct("<I")
END = b"\n"
#: Words of the present and of the last generation of a worker's cache, each.
CACHED_WORDS = 240_000
#: Texts that are split into words at a time; their words are in memory together.
TEXTS_PER_SPLIT = 500
#: Text bytes that go into one record file; a file is read back as a whole.
FILE_TEXT_BYTES = 12 << 20


def default_tokenizer() -> str:
    """The word-end BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: bytes, width: int) -> bytes:
    """One record, without its end byte, of token ids that are stored with ``width`` bytes each."""
    body = BODY.pack(doc_id, width) + ids
    size = struct.pack("<Q", len(body))
    return b"".join((size, SUM.pack(masked_crc(size)), body, SUM.pack(masked_crc(body))))


def parse(data: bytes) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(offset, size of the record, document id, token ids) of each record; ValueError if a checksum is wrong."""
    at = 0
    while at < len(data):
        size, crc = HEAD.unpack_from(data, at)
        start = at + HEAD.size
        body = data[start:start + size]
        if masked_crc(data[at:at + 8]) != crc or SUM.unpack_from(data, start + size)[0] != masked_crc(body):
            raise ValueError(f"damaged record at byte {at}")
        doc_id, width = BODY.unpack_from(body)
        end = start + size + SUM.size + len(END)
        yield at, end - at, doc_id, np.frombuffer(body, f"<u{width}", offset=BODY.size)
        at = end


def _byte_characters() -> str:
    """The character that stands for each byte in a byte-level vocabulary. The space stays, as it parts words here."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = {byte: chr(256 + k) for k, byte in enumerate(sorted(set(range(256)).difference(shown)))}
    return "".join(" " if byte == 32 else others.get(byte, chr(byte)) for byte in range(256))


class WordTokenizer:
    """Token ids of texts by a ``tokenizers`` file that treats white-space separated words apart.

    Words are encoded once and remembered; when there are too many, those that
    weren't used lately go. Words that are one run of letters, perhaps with ASCII
    punctuation behind it, go to the file's model at once, as lower-case letters
    in byte-level form. Letters that the tokenizer would compose or take apart
    first are left to its other steps, and so is every word if these steps do
    something else with plain letters.
    """

    BYTES = _byte_characters()
    LETTERS = "straße día слово 語 the"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._model = self._library.model
        vocabulary = self._library.get_vocab()
        self.width = 2 if max(vocabulary.values()) < 1 << 16 else 4
        self._words: dict[str, bytes] = {"": b""}
        self._last_words: dict[str, bytes] = {}
        self._direct = (vocabulary.keys() >= set(self.BYTES.replace(" ", ""))
                        and b"".join(self._model_ids(self.LETTERS.split())) == self._ids(self.LETTERS))

    def _ids(self, text: str) -> bytes:
        return np.array(self._library.encode(text, add_special_tokens=False).ids, f"<u{self.width}").tobytes()

    def _model_ids(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of lower-case letters."""
        letters = codecs.charmap_decode(" ".join(words).encode(), "strict", self.BYTES)[0].split(" ")
        # Tokens are dropped word by word; kept in lists, they would make Python look for unused objects all the time.
        ids, ends = [], [0]
        for word in letters:
            ids += [token.id for token in self._model.tokenize(word)]
            ends.append(self.width * len(ids))
        packed = np.array(ids, f"<u{self.width}").tobytes()
        return (packed[a:b] for a, b in itertools.pairwise(ends))

    def _learn(self, words: set[str]) -> None:
        whole, lowers, ends_with = [], [], []
        for word in words:
            core = word.rstrip(string.punctuation)
            lower = core.lower()
            if self._direct and lower.isalpha() and (core.isascii() or core.isalpha() and "Σ" not in core and unicodedata.is_normalized("NFC", core)):
                whole.append(word)
                lowers.append(lower)
                ends_with.append(word[len(core):])
            else:
                self._words[word] = self._ids(word)
        if whole:
            ends = {tail: self._ids(tail) for tail in set(ends_with)}
            self._words.update(zip(whole, map(operator.add, self._model_ids(lowers), map(ends.__getitem__, ends_with))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian ids of each text, ``width`` bytes each."""
        return [ids for k in range(0, len(texts), TEXTS_PER_SPLIT) for ids in self._encode_some(texts[k:k + TEXTS_PER_SPLIT])]

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self._words) > CACHED_WORDS:
            self._last_words, self._words = self._words, {"": b""}
        if new := set().union(*split).difference(self._words):
            used = new & self._last_words.keys()
            self._words.update((w, self._last_words[w]) for w in used)
            self._learn(new - used)
        return [b"".join(map(self._words.__getitem__, s)) for s in split]


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _record_column(doc_id: Column, text: Column, tokenizer: str, end_id: int) -> Column:
    @F.pandas_udf(BinaryType())
    def record(ids: pd.Series, texts: pd.Series) -> pd.Series:
        known = load_tokenizer(tokenizer)
        end = int(end_id).to_bytes(known.width, "little")
        encoded = known.encode(texts.fillna("").tolist())
        return pd.Series([frame(i, e + end, known.width) for i, e in zip(ids.tolist(), encoded)], dtype=object)

    return record(doc_id, text)


def write_records(df: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode each text, append ``end_id`` and write record files in ascending order of ``doc_id``.

    A null text is stored as an empty one, so it holds ``end_id`` only. Rows
    must have an id. The number of files follows the amount of text.
    """
    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranged = rows.repartitionByRange(1 + total // FILE_TEXT_BYTES, "doc_id").sortWithinPartitions("doc_id")
    record = _record_column(F.col("doc_id"), F.col("text"), tokenizer, end_id)
    ranged.select(record.cast("string").alias("value")).write.option("lineSep", END.decode()).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Rows of all record files: file number, offset, size, doc_id, n_before (ids before it in its file), n_tokens
    and ids (32-bit little-endian)."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                found = [(o, s, d, len(t), t.astype("<u4").tobytes()) for o, s, d, t in parse(content)]
                part = pd.DataFrame(found, columns=["offset", "size", "doc_id", "n_tokens", "ids"])
                part.insert(0, "file", file)
                part["n_before"] = part["n_tokens"].cumsum() - part["n_tokens"]
                for k in range(0, len(part), 2000):
                    yield part.iloc[k:k + 2000]

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
             .select(F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("file"), "content"))
    return files.mapInPandas(rows, "file long, offset long, size long, doc_id long, n_tokens long, ids binary, n_before long")


def write_index(spark: SparkSession, path: str, index_path: str) -> None:
    """Store where each record lies and how many ids come before it in all files, for shuffled reads."""
    rows = read_records(spark, path).select("doc_id", "file", "offset", "size", "n_tokens", "n_before")
    rows.write.parquet(f"{index_path}/by_file")
    stored = spark.read.parquet(f"{index_path}/by_file")
    # One row per file: the only data that a single task orders.
    totals = stored.groupBy("file").agg(F.sum("n_tokens").alias("in_file"))
    before = totals.select("file", (F.sum("in_file").over(Window.orderBy("file")) - F.col("in_file")).alias("base"))
    before.write.parquet(f"{index_path}/files")


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    """doc_id, file, offset, size, n_tokens and start (ids of all documents before it)."""
    rows, files = (spark.read.parquet(f"{index_path}/{part}") for part in ("by_file", "files"))
    return rows.join(files, "file").select("doc_id", "file", "offset", "size", "n_tokens",
                                           (F.col("base") + F.col("n_before")).alias("start"))


def read_at(data: bytes, offset: int, size: int) -> tuple[int, np.ndarray]:
    """Document id and token ids of the one record that an index row points to."""
    return next((d, t) for _, _, d, t in parse(data[offset:offset + size]))
