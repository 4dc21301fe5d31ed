"""Byte-level BPE vocabularies from their public file formats, loaded once per Python process."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import regex
import tiktoken

#: The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that the encodings' own splitter gives up on when it is long. The split pattern makes one piece of it.
LONG_BLANK = regex.compile(r"\s{4096,}(?!\S)")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def rank_file(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a ``.tiktoken`` rank file, without special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _byte_of_character() -> dict[str, int]:
    """The bytes that byte-level vocabulary files write as printable characters.

    Printable Latin-1 bytes stand for themselves, the others for the code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def json_file(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE ``tokenizer.json``, its added tokens included.

    Ranks can stand for the merge list only where ids follow the order of the
    merges; any other file is refused.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary, byte_of = spec["model"]["vocab"], _byte_of_character()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    merged = [vocabulary[a + b] for a, b in pairs]
    if merged != sorted(set(merged)) or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{path} is not a plain byte-level BPE whose ids follow its merges")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens=added)


def encode_text(text: str, encoding: tiktoken.Encoding, added: bool = False) -> list[int]:
    """Token ids of the whole ``text``, however long its white space; with ``added`` tokens where they stand in it."""
    def encode(part: str) -> list[int]:
        return encoding.encode(part, allowed_special="all" if added else set(), disallowed_special=())

    ids, start = [], 0
    for blank in LONG_BLANK.finditer(text):
        ids += encode(text[start:blank.start()]) + encoding._encode_single_piece(blank.group())
        start = blank.end()
    return ids + encode(text[start:])
