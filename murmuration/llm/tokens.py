"""Byte-level BPE: texts to token ids and back, over Arrow batches.

The vocabulary is a ``tokenizers`` JSON file.  It is read once where the job starts
and sent along with the tasks, so workers need no copy of it.  Words repeat, so each
worker asks the tokenizer only for stretches of text it has not met lately.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm import text

VOCABULARY_FILE = "byte_bpe_50k.json"
REMEMBERED = 300_000  # stretches a worker keeps ids for; a full memory starts anew
REMEMBERED_LENGTH = 64

# The tokenizer always cuts where white space follows another character, so these
# stretches can be encoded one by one.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCH = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
# the pattern that splits text before byte pairs are merged; no merge crosses its matches
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WORD = regex.compile(SPLIT_PATTERN)


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer definition in ``path``, by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order,
    are written as the characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes slices of text; special tokens in a text are ordinary characters."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(vocabulary).model
        character = {b: c for c, b in byte_of_character().items()}
        self.characters = [character[b] for b in range(256)]  # for str.translate of Latin-1 text
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, offset of each text's first id and the end), ids as unsigned 32-bit."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, packed, long = self.known, [], []
        for stretches in map(_STRETCH.findall, texts):
            for stretch in stretches:
                if stretch not in known:
                    known[stretch] = self._ids(stretch)
                    if len(stretch) > REMEMBERED_LENGTH:
                        long.append(stretch)
            packed.append(b"".join([known[s] for s in stretches]))
        for stretch in long:
            known.pop(stretch, None)
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return np.frombuffer(b"".join(packed), dtype="<u4"), offsets

    def _ids(self, stretch: str) -> bytes:
        if stretch[stretch[0] == " ":].isalpha():
            return self._word_ids(stretch)
        return b"".join(map(self._word_ids, _WORD.findall(stretch)))

    def _word_ids(self, word: str) -> bytes:
        """The ids of one match of the split pattern, written as the vocabulary's characters."""
        spelled = word.encode().decode("latin-1").translate(self.characters)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


class RankEncoder:
    """The same ids as ``Encoder``, found faster by merging pairs in the order of their ids.

    Its pattern matcher can't take very long white space; such texts go to ``Encoder``.
    """

    LONG_SPACE = re.compile(r"\s{1000}")

    def __init__(self, vocabulary: str) -> None:
        import tiktoken

        own = decoder(vocabulary)
        table = own.data.tobytes()
        special = {t["id"] for t in json.loads(vocabulary)["added_tokens"]}
        ranks = {table[at: at + size]: i for i, (at, size) in enumerate(zip(own.at.tolist(), own.size.tolist()))
                 if size and i not in special}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.vocabulary = vocabulary

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # the other encoder is large and few texts need it, so most workers never load it
        ids = [encoder(self.vocabulary).encode([t])[0] if self.LONG_SPACE.search(t)
               else self.encoding.encode_to_numpy(t, disallowed_special=()) for t in texts]
        return np.concatenate(ids).astype("<u4"), np.cumsum([0, *map(len, ids)])


@lru_cache(maxsize=2)
def rank_encoder(vocabulary: str) -> RankEncoder:
    return RankEncoder(vocabulary)


class Decoder:
    """Turns ids into bytes through one table holding every token's bytes."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        to_byte = byte_of_character()
        special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        tokens = {i: bytes(to_byte[c] for c in t) for t, i in spec["model"]["vocab"].items() if i not in special}
        tokens |= special
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.size = np.array([len(t) for t in ordered])
        self.at = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(ordered), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(all bytes, first byte of each id and the end)."""
        size = self.size[ids]
        ends = np.concatenate(([0], np.cumsum(size)))
        where = np.arange(ends[-1]) + np.repeat(self.at[ids] - ends[:-1], size)
        return self.data[where], ends


@lru_cache(maxsize=2)
def decoder(vocabulary: str) -> Decoder:
    return Decoder(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 offsets: bool = False) -> DataFrame:
    """``(id, ids)``: the token ids of every text; null and empty texts have none.

    With ``offsets``, ``starts`` holds the character each token begins in.  A character
    may be split over several tokens; they all start in it.  Repeated rows are
    answered each, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        for batch in batches:
            for row, end, data, at in text.slices(batch.column(1)):
                texts = batch.column(1).slice(row, end - row).fill_null("").to_pylist()
                ids, first = own.encode(texts)
                columns = [batch.column(0).slice(row, end - row), text.pack_rows(ids.astype(np.int32), first)]
                if offsets:
                    columns.append(text.pack_rows(_start_characters(decoder(vocabulary), ids, first, data, at), first))
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "starts"][: len(columns)])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, ids array<int>" + ", starts array<int>" * offsets).withColumnRenamed("id", id_col)


def _start_characters(own: Decoder, ids: np.ndarray, first: np.ndarray, data: np.ndarray,
                      at: np.ndarray) -> np.ndarray:
    """Per id, the number of its text's characters that begin before or at the id's first byte, less one."""
    starts = np.cumsum(own.size[ids]) - own.size[ids]  # ids cover the bytes of all texts without gaps
    begun = np.cumsum((data & 0xC0) != 0x80)
    before = np.concatenate(([0], begun))[at[:-1]]
    return (begun[starts] - 1 - np.repeat(before, np.diff(first))).astype(np.int32)


def decode_ids(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """The same rows with the bytes that ``ids_col`` stands for in the new binary column ``out``.

    Tokens are joined as bytes before anything reads them as text, so characters split
    over several tokens come back whole.  A null list gives no bytes; ``out`` replaces a
    column of that name.
    """
    kept = encoded.drop(out)
    position = kept.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = decoder(vocabulary)
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                part = batch.slice(row, 1000)
                lists = part.column(position)
                counts = np.array([0, *lists.value_lengths().fill_null(0).to_pylist()])
                data, ends = own.decode(lists.flatten().to_numpy())
                offsets = pa.array(ends[np.cumsum(counts)], type=pa.int32())
                decoded = pa.Array.from_buffers(
                    pa.binary(), part.num_rows, [None, offsets.buffers()[1], pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, out])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + f", `{out}` binary"
    return kept.mapInArrow(run, schema)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count, a digest of its ids, and a digest of the text decoded from them."""
    vocabulary = read_vocabulary()
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
