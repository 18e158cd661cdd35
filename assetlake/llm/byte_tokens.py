"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import functools
import json
import re

import numpy as np

#: How such vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space so long that matching PATTERN against it fails.
LONG_SPACE = re.compile(r"\s{50000}")


def byte_alphabet() -> dict[str, int]:
    """Byte of each character that vocabularies write for bytes: printable
    characters stand for themselves, the rest follow from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteTokenizer:
    """Encodes whole texts.  ``vocabulary`` is the text of a ``tokenizers``
    JSON file; its special tokens are recognised in the text.

    Texts with very long white space go to the ``tokenizers`` library itself,
    which is slower and gives the same ids."""

    def __init__(self, vocabulary: str):
        import tiktoken

        self.vocabulary = vocabulary
        described = json.loads(vocabulary)
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): number for token, number in described["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @functools.cached_property
    def library(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.encoding.encode_to_numpy(text, allowed_special="all")


@functools.lru_cache(maxsize=1)
def tokenizer_of(vocabulary: str) -> ByteTokenizer:
    """One tokenizer per worker process, shared by its tasks."""
    return ByteTokenizer(vocabulary)
