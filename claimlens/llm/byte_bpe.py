"""Byte-level BPE vocabularies of tokenizer files, for fast encoding in tasks."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (default: the TOKENIZER_DIR variable).

    Read once on the driver and sent to the tasks: executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_encoder(definition: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE tokenizer file, special tokens in texts included."""
    parsed = json.loads(definition)
    model, split = parsed["model"], parsed["pre_tokenizer"]
    if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or parsed["normalizer"]:
        raise ValueError("not a plain byte-level BPE tokenizer")
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("ids do not follow the order of merges")
    to_byte = byte_characters()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _library_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_ids(definition: str, text: str | None) -> np.ndarray:
    """The ids of a text, null being empty.

    The fast encoder gives up on white space of about a million characters;
    such texts are left to the tokenizers library.
    """
    try:
        return byte_encoder(definition).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:
        return np.array(_library_tokenizer(definition).encode(text, add_special_tokens=False).ids, np.uint32)
