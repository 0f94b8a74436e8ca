"""Byte-level BPE encoding and decoding of whole texts.

Ordinary text goes through a fast encoder at once. A long run that the split pattern leaves
whole (a letter repeated a million times, say) is encoded as a tree: its leaves are encoded
in parallel, and neighbours are concatenated by encoding a window around their join again,
growing it until the tokens at both of its edges agree with those already there. A token row
is the encoding of its text exactly when every two neighbours are, so the result equals that
of encoding the run in one go.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from oddsmith.llm.common import read_shipped_file, text_slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""The split pattern of byte-level BPE vocabularies of this family."""

LEAF = 2048
"""Bytes of a leaf; only runs of more characters than this are encoded as trees."""


class ByteBpe:
    """Encoder and decoder for the content of a ``tokenizers`` JSON file.

    Truncation, padding and post-processing of the file are not applied; added tokens in a
    text become their ids.
    """

    def __init__(self, content: bytes):
        spec = json.loads(content)
        library = Tokenizer.from_str(content.decode())
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"].get("type") != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("a byte-level BPE vocabulary without normaliser and prefix space is needed")
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._bare = Tokenizer(library.model)
        self._letter = _byte_letters()
        letter_byte = {c: b for b, c in enumerate(self._letter)}
        vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in self._added}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow its merge order")
        ranks = {bytes(letter_byte[c] for c in token): i for token, i in vocabulary.items()}
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self._added)
        self._long = regex.compile(rf"\p{{L}}{{{LEAF},}}|\p{{N}}{{{LEAF},}}|[^\s\p{{L}}\p{{N}}]{{{LEAF},}}|\s{{{LEAF},}}")
        self._split = regex.compile(SPLIT)
        self._names = regex.compile("|".join(map(regex.escape, self._added)) or "(?!)")

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers."""
        if len(text) < LEAF or not self._long.search(text):
            return self._fast.encode_to_numpy(text, allowed_special="all").astype("<u4")
        parts: list[np.ndarray] = []
        start = 0
        for name in self._names.finditer(text):
            parts += self._segment(text, start, name.start())
            parts.append(np.array([self._added[name.group()]], "<u4"))
            start = name.end()
        parts += self._segment(text, start, len(text))
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, added tokens included; bytes that are no UTF-8 become U+FFFD."""
        return self._fast.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")

    def _segment(self, text: str, start: int, end: int) -> Iterator[np.ndarray]:
        """Encodes text between added tokens, piece by piece only around its long pieces:
        blanks before one are split differently at the end of a text."""
        text = text[start:end]
        start = solid = 0
        blanks: list[str] = []
        for piece in self._split.finditer(text):
            if piece.end() - piece.start() >= LEAF:
                for part in (text[start:solid], *blanks):
                    yield np.array(self._fast.encode_ordinary(part), "<u4")
                yield self._tree(piece.group())
                start = solid = piece.end()
                blanks = []
            elif regex.fullmatch(r"\s+", piece.group()):
                blanks.append(piece.group())
            else:
                solid, blanks = piece.end(), []
        yield np.array(self._fast.encode_ordinary(text[start:]), "<u4")

    def _tree(self, run: str) -> np.ndarray:
        letters = "".join(self._letter[b] for b in run.encode())
        leaves = self._bare.encode_batch([letters[i : i + LEAF] for i in range(0, len(letters), LEAF)])
        level = [list(zip(leaf.ids, leaf.tokens)) for leaf in leaves]
        while len(level) > 1:
            joined = [self._concatenate(a, b) for a, b in zip(level[::2], level[1::2])]
            level = joined + level[len(joined) * 2 :]
        return np.array([i for i, _ in level[0]], "<u4")

    def _tokens(self, letters: str) -> list[tuple[int, str]]:
        found = self._bare.encode(letters)
        return list(zip(found.ids, found.tokens))

    def _concatenate(self, left: list, right: list) -> list:
        reach = 4
        while True:
            a, b = min(reach, len(left)), min(reach, len(right))
            window = self._tokens("".join(v for _, v in left[len(left) - a :] + right[:b]))
            if (a == len(left) or window[0] == left[-a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[: len(left) - a] + window + right[b:]
            reach *= 2


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary file: the byte's own
    character where it is printable Latin-1, else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@functools.lru_cache(maxsize=2)
def loaded(content: bytes) -> ByteBpe:
    """The encoder for a file's content, made once per Python worker."""
    return ByteBpe(content)


def encode_texts(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes every whole text. Returns the key and ``ids``, the token ids as packed
    little-endian unsigned 32-bit integers. Null text counts as empty and gives no ids."""
    content = read_shipped_file(documents.sparkSession, tokenizer_file)

    def encode(batches):
        bpe = loaded(content.value)
        for batch in text_slices(batches):
            ids = [bpe.encode(t or "").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(ids, pa.binary())], ["key", "ids"])

    rows = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, tokenizer_file: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Decodes packed ids as ``encode_texts`` returns them. Returns the key, ``ids`` and
    ``text``. Null ids give an empty text."""
    content = read_shipped_file(encoded.sparkSession, tokenizer_file)

    def decode(batches):
        bpe = loaded(content.value)
        for batch in text_slices(batches, "ids"):
            texts = [bpe.decode(np.frombuffer(i or b"", "<u4")) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("ids"), pa.array(texts, pa.string())], ["key", "ids", "text"])

    rows = encoded.select(encoded[key].alias("key"), encoded[ids].alias("ids"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(decode, f"key {kind}, ids binary, text string").withColumnRenamed("key", key)
