"""BPE encoding through a table of distinct words, and decoding through the vocabulary.

Texts are cut at white space, which the tokenizer drops, so the ids of a text are those of
its words in order.  Documents travel as blocks of small word numbers; each block's distinct
words go to the task that owns the word, which encodes it once for the whole corpus, and the
ids come back to the block and are joined to the numbers by position.

This holds for tokenizers that never join characters across white space and drop it.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from resync.llm.arrow_text import bounded, codes_of, split_words

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core

BLOCK_BYTES = 8 << 20
#: Text that a task cuts into pieces at a time, as this takes many times as much memory.
SLICE_BYTES = 1 << 20
#: Documents that are put together or decoded at a time, for the same reason.
SLICE_ROWS = 200
#: Pieces that an encoding task gathers before it returns them to their blocks.
RETURNED_PIECES = 1 << 18
SPECIAL_MARK = "<|"
#: Letters that keep their accents and stay one letter when normalised and in lower case.
PLAIN_LOWER = "a-z\xdf-\xf6\xf8-\xff"
PLAIN_LETTERS = "A-Z\xc0-\xd6\xd8-\xde" + PLAIN_LOWER
#: Words that go to the BPE model in one text.
LINE_WORDS = 1000


@lru_cache(maxsize=4)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation or padding; once per process."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_definition(path: str) -> str:
    """A tokenizer file's text; tasks get the text, as they may not see the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def split_pieces(text: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut texts into pieces that can be encoded alone: codes, offsets, distinct pieces.

    Pieces are words, with closing punctuation apart and plain words in lower case, which makes
    far fewer distinct ones.  Words with a special token's mark stay as they are, and so do
    others: some letters join a following accent only in lower case, and the tokenizer joins
    accents before it lowers the case.  Punctuation stays with letters that end in an accent
    once they are normalised, such as a capital I with a dot, as the tokenizer takes both
    together.
    """
    apart = pc.replace_substring_regex(
        text.fill_null(""), pattern=rf"([{PLAIN_LETTERS}0-9])([.,;:!?%&*#$]+)([\x20\x09-\x0D]|$)",
        replacement=r"\1 \2\3")
    flat, offsets = split_words(apart)
    codes, words = codes_of(flat)
    plain = pc.or_(pc.and_not(pc.string_is_ascii(words), pc.match_substring(words, SPECIAL_MARK)),
                   pc.match_substring_regex(words, f"^[{PLAIN_LETTERS}]+$"))
    merged, pieces = codes_of(pc.if_else(plain, pc.utf8_lower(words), words))
    return merged[codes], offsets, pieces


def byte_letters(text: str) -> str:
    """``text`` as byte-level vocabularies spell it, without its spaces.

    Each byte is one letter: itself if it is printable in Latin-1, else the next from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(0x100) if b not in printable]
    return "".join(chr(b if b in printable else 0x100 + others.index(b)) for b in text.encode())


#: The lower-case letters beyond ASCII, and how byte-level vocabularies spell them.
SPELLED = [(chr(c), byte_letters(chr(c))) for c in range(0xDF, 0x100) if c != 0xF7]


@lru_cache(maxsize=4)
def word_model(definition: str) -> tuple[Tokenizer, np.ndarray] | None:
    """The bare BPE model for lower-case words, and which of its ids end a word.

    None if the tokenizer changes or cuts such words before it merges, or doesn't mark word ends.
    """
    whole, parts, letters = load_tokenizer(definition), json.loads(definition), string.ascii_lowercase
    suffix = parts["model"].get("end_of_word_suffix")
    if not suffix or whole.normalizer and whole.normalizer.normalize_str(letters) != letters or (
            [word for word, _ in whole.pre_tokenizer.pre_tokenize_str(letters + "\xe9")] != [byte_letters(letters + "\xe9")]):
        return None
    bare = Tokenizer.from_str(json.dumps(parts | {
        "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "post_processor": None}))
    bare.no_truncation()
    bare.no_padding()
    ends = np.zeros(bare.get_vocab_size(), bool)
    ends[[i for piece, i in bare.get_vocab().items() if piece.endswith(suffix)]] = True
    return bare, ends


def encode_pieces(definition: str, pieces: pa.Array) -> pa.ListArray:
    """The ids of each piece.

    Plain words in lower case go to the BPE model many at a time, and word ends tell their ids
    apart; only other pieces need the tokenizer's own preparation, one by one.
    """
    model = word_model(definition)
    plain = pc.match_substring_regex(pieces, f"^[{PLAIN_LOWER}]+$").to_numpy(zero_copy_only=False) & (model is not None)
    ids, lengths = [], np.zeros(len(pieces), np.int64)
    if plain.any():
        words = pieces.filter(pa.array(plain))
        cuts = np.append(np.arange(0, len(words), LINE_WORDS), len(words)).astype(np.int32)
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts), words), " ")
        for letter, spelled in SPELLED:
            lines = pc.replace_substring(lines, letter, spelled)
        ids = [np.array(e.ids, np.int32) for e in model[0].encode_batch_fast(lines.to_pylist(), add_special_tokens=False)]
        lengths[plain] = np.diff(np.flatnonzero(model[1][np.concatenate(ids)]), prepend=-1)
    others = load_tokenizer(definition).encode_batch_fast(
        pieces.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)
    lengths[~plain] = [len(e.ids) for e in others]
    flat = np.concatenate([np.zeros(0, np.int32), *ids, *(np.array(e.ids, np.int32) for e in others)])
    order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
    ends = np.concatenate(([0], np.cumsum(lengths[order]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)).take(pa.array(np.argsort(order)))


def ids_of_texts(codes: np.ndarray, offsets: np.ndarray, piece_ids: pa.ListArray) -> pa.ListArray:
    """Replace each text's piece codes by the ids of the pieces."""
    lengths = pc.list_value_length(piece_ids).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(lengths[codes])))[offsets]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                    piece_ids.take(pa.array(codes)).flatten())


def encode_texts(definition: str, text: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, ``end_id`` after each, and how many each text has."""
    codes, offsets, pieces = split_pieces(text)
    texts = ids_of_texts(codes, offsets, encode_pieces(definition, pieces))
    ends = texts.offsets.to_numpy()
    return np.insert(texts.values.to_numpy(), ends[1:], end_id), np.diff(ends).astype(np.int64) + 1


def pack_numbers(codes: np.ndarray) -> bytes:
    """Numbers below 2**32 as compressed bytes, equal places of the numbers together."""
    return pa.compress(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack_numbers(packed: bytes, n: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(packed, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(places.T).view("<u4").ravel()


def split_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The same as :func:`split_pieces`, slice by slice, with codes as 32-bit numbers."""
    codes, counts, found = [], [], []
    for part in bounded([block], "text", SLICE_BYTES):
        own, offsets, pieces = split_pieces(part.column("text"))
        codes.append(own.astype(np.int32))
        counts.append(np.diff(offsets))
        found.append(pieces)
    merged, pieces = codes_of(pa.concat_arrays(found))
    starts = np.cumsum([0, *map(len, found)])
    return (np.concatenate([merged[start + own].astype(np.int32) for start, own in zip(starts, codes)]),
            np.cumsum(np.concatenate([[0], *counts])), pieces)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray, pa.Array]]:
    """Key, ids, codes, offsets and distinct pieces of each block.

    The key covers the block's place and content, so that blocks of two reads only meet if
    they are the same.
    """
    part = TaskContext.get().partitionId()
    for number, batch in enumerate(bounded(batches, "text", BLOCK_BYTES)):
        codes, offsets, pieces = split_block(batch)
        digest = xxhash.xxh64(f"{part} {number}")
        for content in (codes.tobytes(), offsets.tobytes(), "\n".join(pieces.to_pylist())):
            digest.update(content)
        yield digest.intdigest() - (1 << 63), batch.column("id"), codes, offsets, pieces


def _block_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, _, _, _, pieces in _blocks(batches):
        yield pa.record_batch({"block": pa.repeat(key, len(pieces)),
                               "code": pa.array(np.arange(len(pieces), dtype=np.int32)), "piece": pieces})


def _block_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, ids, codes, offsets, pieces in _blocks(batches):
        yield pa.record_batch({
            "block": pa.array([key]), "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "offsets": pa.array([offsets.tolist()], pa.list_(pa.int64())),
            "codes": pa.array([pack_numbers(codes)], pa.binary()), "pieces": pa.array([len(pieces)], pa.int32())})


def _piece_encoder(definition: str) -> Callable:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:  # sorted by piece: equal ones are neighbours
            codes, distinct = codes_of(batch.column("piece"))
            held.append(pa.record_batch({"block": batch.column("block"), "code": batch.column("code"),
                                         "tokens": encode_pieces(definition, distinct).take(pa.array(codes))}))
            rows += batch.num_rows
            if rows >= RETURNED_PIECES:
                yield _by_block(held)
                held, rows = [], 0
        if held:
            yield _by_block(held)
    return encode


def _by_block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Encoded pieces as one packed row for each block they return to."""
    table = pa.Table.from_batches(held).combine_chunks()
    order = np.argsort(table["block"].to_numpy(), kind="stable")
    block, code = table["block"].to_numpy()[order], table["code"].to_numpy()[order]
    tokens = table["tokens"].chunk(0).take(pa.array(order))
    ends, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy()
    first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    runs = list(zip(first, np.append(first[1:], len(block))))
    packed = lambda parts: pa.array(map(pack_numbers, parts), pa.binary())
    return pa.record_batch({
        "block": block[first], "n": np.array([b - a for a, b in runs]), "codes": packed(code[a:b] for a, b in runs),
        "lengths": packed(np.diff(ends[a:b + 1]) for a, b in runs),
        "n_ids": np.array([ends[b] - ends[a] for a, b in runs], np.int64), "ids": packed(ids[ends[a]:ends[b]] for a, b in runs)})


def _assemble(texts: pa.Table, pieces: pa.Table) -> pa.Table:
    """One block: its texts as codes, and the ids of its pieces."""
    returned = pieces.to_pylist()
    if texts.num_rows != 1 or sum(row["n"] for row in returned) != texts["pieces"][0].as_py():
        raise ValueError("the documents changed between two reads: write them to a table first")
    offsets = np.array(texts["offsets"][0].as_py())
    codes = unpack_numbers(texts["codes"][0].as_py(), offsets[-1])
    column = lambda name, n: np.concatenate([np.zeros(0, np.uint32), *(unpack_numbers(row[name], row[n]) for row in returned)])
    ends = np.append(0, np.cumsum(column("lengths", "n"), dtype=np.int64)).astype(np.int32)
    tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(column("ids", "n_ids").astype(np.int32)))
    by_code = tokens.take(pa.array(np.argsort(column("codes", "n"))))
    cuts = [offsets[start:start + SLICE_ROWS + 1] for start in range(0, len(offsets) - 1, SLICE_ROWS)]
    ids = [ids_of_texts(codes[cut[0]:cut[-1]], cut - cut[0], by_code) for cut in cuts]
    return pa.table({"id": texts["ids"][0].values, "ids": pa.chunked_array(ids, pa.list_(pa.int32()))})


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: id and ``ids``, the token ids of its whole text in order.

    ``definition`` is a tokenizer's JSON text (:func:`read_definition`).  Null and blank texts
    have no ids.  Repeated rows and null ids are encoded like any other row; other columns are
    ignored.  ``docs`` is read twice and must give the same rows each time, as a written
    table does; if it doesn't, the job fails.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    texts = slim.mapInArrow(
        _block_texts, f"block long, ids array<{kind}>, offsets array<long>, codes binary, pieces int")
    pieces = (slim.mapInArrow(_block_pieces, "block long, code int, piece string")
              .repartition("piece").sortWithinPartitions("piece")
              .mapInArrow(_piece_encoder(definition), "block long, n long, codes binary, lengths binary, n_ids long, ids binary"))
    return (texts.groupBy("block").cogroup(pieces.groupBy("block"))
            .applyInArrow(_assemble, f"id {kind}, ids array<int>")
            .withColumnRenamed("id", id_col))


def decode_documents(encoded: DataFrame, definition: str, ids_col: str = "ids",
                     text_col: str = "text") -> DataFrame:
    """Add the decoded text, special tokens included, by joining ids to the vocabulary's pieces.

    The vocabulary is a table of fixed size, so each task holds it and joins whole Arrow
    batches at once.  Pieces are joined by one space, as the library does for tokenizers
    without a decoder; others are refused.  Null ids give an empty text.
    """
    tokenizer = load_tokenizer(definition)
    if tokenizer.decoder is not None:
        raise ValueError("only tokenizers without a decoder step are supported")
    # Tasks get the pieces alone: a whole tokenizer takes each of them tens of MB.
    vocabulary = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                ids = part.column(ids_col)
                ids = pc.if_else(pc.is_valid(ids), ids, pa.scalar([], ids.type))
                pieces = pa.ListArray.from_arrays(
                    pc.subtract(ids.offsets, ids.offsets[0]), vocabulary.take(ids.flatten()))
                yield part.append_column(text_col, pc.binary_join(pieces, " "))

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField(text_col, T.StringType())]))
