"""Subword ids of a fixed byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary cuts a text before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The vocabulary's one special token.
SPECIAL = {"<|endoftext|>": 50256}


def vocabulary_file(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=4)
def encoding(path: str, special: bool = False) -> tiktoken.Encoding:
    """The vocabulary's encoder; each worker process reads the file once."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=SPECIAL if special else {})


def encode(path: str, texts: Sequence[str | None], special: bool = False) -> list[np.ndarray]:
    """Ids of each text as 16-bit numbers; a null text has none.

    The special token's string is ordinary text unless ``special`` asks for its id.
    """
    encoder, allowed = encoding(path, special), set(SPECIAL) if special else set()
    return [np.asarray(encoder.encode_to_numpy(text, allowed_special=allowed, disallowed_special=()) if text else (), np.uint16) for text in texts]
