"""Token ids of texts under the public tokenizer files of one folder."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The faster encoder backtracks over white space and gives up on very long runs.
LONG_WHITE_SPACE = re.compile(r"\s{1000}")


class ByteTokenizer:
    """The byte-level vocabulary of ``byte_bpe_50k.json`` and ``byte_bpe_50k.tiktoken``.

    Both files hold the same vocabulary. Ordinary text goes through the faster library; texts
    with a marker token to be recognised, or with very long runs of white space, through the
    other. The ids are the same.
    """

    def __init__(self, folder: str, markers: bool = True):
        """With ``markers``, marker strings in a text become marker tokens, else ordinary text."""
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.full.encode_special_tokens = not markers
        self.markers = [t.content for t in self.full.get_added_tokens_decoder().values()] if markers else []

    def encode(self, text: str) -> list[int]:
        if any(m in text for m in self.markers) or LONG_WHITE_SPACE.search(text):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=2)
def byte_tokenizer(folder: str, markers: bool = True) -> ByteTokenizer:
    return ByteTokenizer(folder, markers)
