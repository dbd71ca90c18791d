"""Token ids of a public byte-level vocabulary, without special tokens around a text."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from .bpe import byte_letters

#: How such vocabularies cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """Encodes texts as the tokenizers library does with the vocabulary file at ``path``, several times as fast.

    ``specials`` says whether the strings of special tokens inside a text stand for those tokens; else they are text.
    """

    def __init__(self, path: str, specials: bool = True):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        split = file["pre_tokenizer"]
        if file["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        letters = {c: b for b, c in enumerate(byte_letters())}
        ids = {bytes(letters[c] for c in t): i for t, i in file["model"]["vocab"].items() if t not in special}
        merged = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        order = [file["model"]["vocab"][a + b] for a, b in merged]
        if order != sorted(order):
            raise ValueError(f"{path} numbers its tokens in another order than it merges them")
        self.fast = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ids, special_tokens=special if specials else {})
        self.slow = Tokenizer.from_file(path)
        self.slow.encode_special_tokens = not specials
        #: The bytes that each id stands for.
        self.bytes = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for t, i in [*ids.items(), *((s.encode(), i) for s, i in special.items())]:
            self.bytes[i] = t

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # it gives up on very long runs of white space
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)
