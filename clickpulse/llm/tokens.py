"""Byte-level BPE encoding of text columns with a tokenizer file given by its path."""

from __future__ import annotations

import json
import os

import tiktoken

# The tokenizer file used unless a job is given another one.
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# How byte-level BPE cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _byte_of_symbol() -> dict[str, int]:
    """Bytes by the character that stands for them in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others, in order, take the characters
    from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizer.json`` file, in an encoder about five times faster.

    The file's merges must be in the order of the ids they make, as for GPT-2 vocabularies.
    Encode with :func:`encode_text`.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    added = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    symbols = _byte_of_symbol()
    vocabulary = {token: i for token, i in spec["model"]["vocab"].items() if token not in added}
    made = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in spec["model"]["merges"]]
    ids = [vocabulary[token] for token in made]
    if ids != sorted(ids) or len(vocabulary) != len(made) + 256:
        raise ValueError(f"{path}: merges are not in the order of their ids")
    ranks = {bytes(symbols[c] for c in token): i for token, i in vocabulary.items()}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def encode_text(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text; the string of an added token becomes that token, as in the tokenizer file."""
    return encoder.encode(text, allowed_special="all")
