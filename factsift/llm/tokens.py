"""Byte-level BPE token ids of texts of any length."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once. The fast encoder fails on runs of white space several times as long.
LONG = 1 << 18
#: Between two words, where no token and no special token can reach over.
BETWEEN = re.compile(r"(?<=[a-z])(?= [a-z])")


@lru_cache(maxsize=1)
def ranks(folder: str) -> dict[bytes, int]:
    """The id of every token's bytes, but for the special token."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=1)
def encoder(folder: str) -> tiktoken.Encoding:
    """The fast encoder of the 50,257 ids."""
    known = ranks(folder)
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=known, special_tokens={"<|endoftext|>": len(known)})


@lru_cache(maxsize=2)
def patient_encoder(folder: str, special: bool) -> Tokenizer:
    """The encoder for pieces that stay long because no two words follow each other."""
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = not special
    return tokenizer


def _parts(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > LONG:
        found = BETWEEN.search(text, start + LONG // 2)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def byte_ids(text: str, folder: str, special: bool = False) -> np.ndarray:
    """The ids of a text; with ``special``, ``<|endoftext|>`` in it is one id, else plain text."""
    allowed = "all" if special else set()
    return np.concatenate([
        patient_encoder(folder, special).encode(part, add_special_tokens=False).ids if len(part) > LONG
        else encoder(folder).encode_to_numpy(part, allowed_special=allowed, disallowed_special=())
        for part in _parts(text)
    ]).astype(np.uint16)
