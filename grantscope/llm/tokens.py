"""Token ids of whole texts, packed as little-endian unsigned 32-bit numbers.

A vocabulary is a `tokenizers` file. Its merges are run by tiktoken, which is
several times faster. Texts that name one of its special tokens, and words that
need its own normaliser, go through the file's tokenizer itself.
"""

from __future__ import annotations

import json
import struct
import unicodedata

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from grantscope.session import ship_package

#: Tokenised words remembered per worker before starting afresh.
REMEMBERED_WORDS = 1_000_000
#: How byte-level vocabularies split a text, and how those with word ends do.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Stands for the end of a word while merging.
WORD_END = "\0"
#: First character whose lower case is left to the vocabulary's own tokenizer.
BEYOND_LATIN = "Ā"


def byte_names() -> dict[str, int]:
    """The character that names each byte in a vocabulary: itself if it prints, else the next from 256 on."""
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(prints)]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


def read_merges(path: str, pattern: str, end: str = ""):
    """The merges of a vocabulary file as a tiktoken encoding with the same ids.

    Ids must follow the order of the merges, as they do in public vocabularies.
    `end` is put where a token marks the end of a word.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, special = content["model"], {t["content"] for t in content["added_tokens"]}
    names, suffix = byte_names(), model.get("end_of_word_suffix") or ""
    merges = ("".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"])
    order = [model["vocab"][token] for token in merges]
    if order != sorted(order):
        raise ValueError(f"ids do not follow the order of merges in {path}")
    ranks = {}
    for token, i in model["vocab"].items():
        if token not in special:
            plain = token.removesuffix(suffix)
            ranks[bytes(names[c] for c in plain) + end.encode() * (plain != token)] = i
    return tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


class ByteTexts:
    """Ids of a byte-level vocabulary."""

    pattern, end = BYTE_LEVEL, ""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.encoding = read_merges(path, self.pattern, self.end)

    def by_tokenizer(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def merged(self, text: str) -> bytes:
        ids = self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self.by_tokenizer(text)
        return self.merged(text)


class WordTexts(ByteTexts):
    """Ids of a vocabulary that marks word ends and drops white space and case.

    Its words do not depend on each other, so each one is tokenised once.
    """

    pattern, end = rf"[^{WORD_END}]+{WORD_END}", WORD_END

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.parts = regex.compile(WORD_LEVEL)
        self.known: dict[bytes, bytes] = {}

    def word(self, word: bytes) -> bytes:
        text = unicodedata.normalize("NFC", word.decode())
        if WORD_END in text or max(text) >= BEYOND_LATIN:
            return self.by_tokenizer(text)
        parts = [text] if word.isalpha() else self.parts.findall(text.lower())
        return self.merged("".join([part + WORD_END for part in parts]))

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self.by_tokenizer(text)
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        words = text.encode("utf-8", "replace").lower().split()
        for word in words:
            if word not in known:
                known[word] = self.word(word)
        return b"".join(map(known.__getitem__, words))


def token_pieces(
    spark: SparkSession, text: Column, path: str, kind: type[ByteTexts], limit: int, end_id: int
) -> Column:
    """Token ids of each text and `end_id`, cut into pieces of `limit` tokens; the last may be shorter.

    A null text counts as empty. A piece is a binary of 4 bytes per id.
    """
    ship_package(spark)
    texts: list[ByteTexts] = []
    tail = np.uint32(end_id).astype("<u4").tobytes()

    @F.pandas_udf("array<binary>")
    def cut(column: pd.Series) -> pd.Series:
        if not texts:
            texts.append(kind(path))
        out = []
        for value in column:
            ids = texts[0].encode(value or "") + tail
            out.append([ids[i : i + 4 * limit] for i in range(0, len(ids), 4 * limit)])
        return pd.Series(out)

    return cut(text)
