"""Byte-level BPE encoding and decoding over Arrow batches, using the `tokenizers` library.

Byte-level vocabularies map each byte to a printable character. Encoding applies that mapping and merges pairs;
decoding reverses it. A token can end mid-character, so token bytes are concatenated before UTF-8 decoding.
Neither operation shuffles. The vocabulary is read on the driver and broadcast, so executors don't need the file.
"""

import base64
import codecs
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from hashmark.llm.arrays import (
    ArrowColumn,
    to_binary_array,
    lengths_to_offsets,
    flatten_lists,
    flatten_bytes,
    to_list_array,
    chunk_ranges,
)
from hashmark.llm.words import iter_chunks, is_whitespace

# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

MEMO_BYTES = 32 << 20
BYTES_PER_CALL = 16 << 10
IDS_PER_CHUNK = 1 << 20

Batches = Iterator[pa.RecordBatch]
BatchTransform = Callable[[Batches], Batches]

_DECODED_SCHEMA = "text string, pending binary"


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary in the `tokenizers` JSON format.

    Pre-tokenization uses the standard byte-level regex: contractions, letters, digits, other symbols and whitespace.
    """

    definition: str

    @classmethod
    def from_json(cls, path: str | Path) -> "Vocabulary":
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_standard
            or pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
        ):
            raise ValueError(
                f"{path} is not a byte-level vocabulary that leaves the text as it is."
            )
        return cls(definition)

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line.

        Merges are implicit: any two tokens merge if their concatenation is also a token, lowest rank first.
        """
        byte_to_char = bytes_to_unicode()
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        ranks = {
            "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
            for token, _, rank in lines
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def token_bytes(self) -> list[bytes | None]:
        """Return each token's raw bytes, indexed by token id, with None for unused ids."""
        config = json.loads(self.definition)
        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
        added = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        learned = (
            (token_id, token)
            for token, token_id in config["model"]["vocab"].items()
            if token_id not in added
        )
        id_to_bytes = added | {
            token_id: bytes(map(char_to_byte.__getitem__, token))
            for token_id, token in learned
        }
        return [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)]


class Encoder:
    """Batch text encoder that runs on executors.

    A few frequent words make up most of a corpus, so texts are split into segments at guaranteed pre-tokenizer
    boundaries and only cache misses are tokenized. The cache holds up to `MEMO_BYTES`.
    """

    def __init__(self, definition: str, token_sizes: np.ndarray):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_sizes = token_sizes
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and their row offsets."""
        data, text_offsets = flatten_bytes(texts)
        segment_offsets = _segment_bounds(data, text_offsets)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return ids, id_offsets[np.searchsorted(segment_offsets, text_offsets)]

    def offsets(
        self, texts: ArrowColumn, ids: np.ndarray, row_offsets: np.ndarray
    ) -> pa.StructArray:
        """Return each token's character span [start, stop) within its text."""
        data, text_offsets = flatten_bytes(texts)
        char_counts = lengths_to_offsets(data & 0xC0 != 0x80)
        byte_offsets = lengths_to_offsets(self._token_sizes[ids])
        text_starts = np.repeat(char_counts[text_offsets[:-1]], np.diff(row_offsets))
        starts = char_counts[byte_offsets[:-1] + 1] - 1 - text_starts
        stops = char_counts[byte_offsets[1:]] - text_starts
        return pa.StructArray.from_arrays(
            [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
        )

    def _ids_of(self, segments: pa.BinaryArray) -> pa.ListArray:
        cache_indices = np.full(len(segments), -1)
        matches = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        all_ids = pa.concat_arrays([self._known_ids, self._tokenize(cache_misses)])
        if self._known.nbytes + cache_misses.nbytes + all_ids.nbytes <= MEMO_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                all_ids,
            )
        return all_ids.take(cache_indices)

    def _tokenize(self, segments: pa.BinaryArray) -> pa.ListArray:
        sizes = pc.binary_length(segments).to_numpy()
        texts = segments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        id_list: list[int] = []
        for start, stop in chunk_ranges(sizes, BYTES_PER_CALL):
            batch = [texts[start:stop]]
            id_list += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(id_list, np.int32)
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_sizes[ids]), lengths_to_offsets(sizes)
            ),
        )


class SharedEncoder:
    """A broadcast vocabulary from which each worker process lazily builds one `Encoder`, reused across its tasks."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        sizes = np.array(
            [len(token or b"") for token in vocabulary.token_bytes()], np.int32
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": vocabulary.definition, "token_sizes": sizes}
        )

    def get(self) -> Encoder:
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], state["token_sizes"])
        return state["encoder"]


def encode(df: DataFrame, vocabulary: Vocabulary, offsets: bool = False) -> DataFrame:
    """Replace `text` with its token `ids`. If `offsets` is set, also add each token's character span [start, stop).

    A character split across tokens is included in each token's span. Null or empty text yields no ids, long text is
    not truncated, invalid UTF-8 is replaced with U+FFFD, and special tokens are encoded as plain text. Rows are not
    deduplicated. Other columns pass through unless their names conflict with an output column.
    """
    offsets_ddl = ", offsets array<struct<start: int, stop: int>>" if offsets else ""
    step = partial(_encode_batches, SharedEncoder(df.sparkSession, vocabulary), offsets)
    return _apply_batch_transform(
        _sanitize_utf8(df), "text", step, f"ids array<int>{offsets_ddl}"
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `text`, decoded from `ids`, and `pending`, the bytes of any incomplete trailing character.

    Invalid UTF-8 and null or out-of-vocabulary ids become U+FFFD. Null or empty `ids` yield an empty string.
    Rows are not deduplicated. Other columns pass through unless their names conflict with an output column.
    """
    return _apply_batch_transform(
        df, "ids", _make_decode_transform(df.sparkSession, vocabulary), _DECODED_SCHEMA
    )


def round_trip(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute `decode(encode(df))` using one Python process per task instead of two."""
    encode_step = partial(
        _encode_batches, SharedEncoder(df.sparkSession, vocabulary), False
    )
    decode_step = _make_decode_transform(df.sparkSession, vocabulary)
    return _apply_batch_transform(
        _sanitize_utf8(df),
        "text",
        lambda batches: decode_step(encode_step(batches)),
        f"ids array<int>, {_DECODED_SCHEMA}",
    )


def _sanitize_utf8(df: DataFrame) -> DataFrame:
    return df.withColumn("text", make_valid_utf8("text"))


def _apply_batch_transform(
    df: DataFrame, column: str, step: BatchTransform, output_ddl: str
) -> DataFrame:
    """Apply a transform that reads `column` and appends columns. Pass-through columns are aliased to avoid clashes."""
    output_schema = StructType.fromDDL(output_ddl)
    source_df = df.drop(*{*output_schema.names} - {column})
    aliased_df = source_df.toDF(
        *[
            name if name == column else f"passed_{n}"
            for n, name in enumerate(source_df.columns)
        ]
    )
    result_df = aliased_df.mapInArrow(
        step, StructType([*aliased_df.drop("text").schema, *output_schema])
    )
    return result_df.toDF(*source_df.drop("text").columns, *output_schema.names)


def _encode_batches(shared: SharedEncoder, offsets: bool, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        encoder = shared.get()
        ids, row_offsets = encoder.encode(chunk["text"])
        encoded = chunk.append_column("ids", to_list_array(ids, row_offsets))
        if offsets:
            encoded = encoded.append_column(
                "offsets",
                to_list_array(
                    encoder.offsets(chunk["text"], ids, row_offsets), row_offsets
                ),
            )
        yield encoded.drop_columns(["text"])


def _segment_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Split before the last character of each whitespace run, where the pre-tokenizer always starts a new match."""
    is_visible = np.arange(256) > 0x20
    is_visible[list(UNICODE_SPACE_LEAD_BYTES)] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_whitespace(data[:-1]) & is_visible[data[1:]]
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _make_decode_transform(
    spark: SparkSession, vocabulary: Vocabulary
) -> BatchTransform:
    return partial(
        _decode_batches,
        spark.sparkContext.broadcast(pa.array(vocabulary.token_bytes(), pa.binary())),
    )


def _decode_batches(spellings: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for start, stop in chunk_ranges(lengths, IDS_PER_CHUNK):
            chunk = batch.slice(start, stop - start)
            ids = pc.list_flatten(chunk["ids"]).fill_null(-1).to_numpy()
            tokens = spellings.value.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(spellings.value)))
            )
            data, token_offsets = flatten_bytes(
                tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
            )
            row_bytes = to_binary_array(
                data, token_offsets[lengths_to_offsets(lengths[start:stop])]
            )
            texts, pending = zip(
                *map(_decode_partial_utf8, row_bytes.to_pylist()), strict=True
            )
            chunk = chunk.append_column("text", pa.array(texts, pa.string()))
            yield chunk.append_column("pending", pa.array(pending, pa.binary()))


def _decode_partial_utf8(spelled: bytes) -> tuple[str, bytes]:
    text, consumed = codecs.utf_8_decode(spelled, "replace", False)
    return text, spelled[consumed:]
