"""Public byte-level vocabularies, loaded once per worker process."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

# The split of byte-level BPE vocabularies: letters, digits and signs, each with one space before.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space too long for the pattern, whose lookahead would exhaust its stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

# The vocabularies' own mark between texts; its id follows those of all other tokens.
SEPARATOR = "<|endoftext|>"


class Vocabulary:
    """``ids`` of a whole text, and for each id its length in bytes and whether these are no whole characters."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.separator = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = tiktoken.Encoding(path, pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(self.separator, np.int64)
        self.is_fragment = np.zeros(max(ranks.values()) + 1, bool)
        for token, rank in ranks.items():
            self.is_fragment[rank] = "\ufffd" in token.decode(errors="replace")
            self.lengths[rank] = len(token)

    def ids(self, text: str) -> np.ndarray:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last blank of a run belongs to the word after it.
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at: run.start()])
            ids += self.unsplit.encode_ordinary(text[run.start(): end])
            at = end
        return np.array(ids + self.encoding.encode_ordinary(text[at:]), "<u4")

    def ids_with_separators(self, text: str) -> np.ndarray:
        """Like ``ids``, but a separator written in the text is one token."""
        parts = [self.ids(part) for part in text.split(SEPARATOR)]
        return np.concatenate([x for part in parts for x in ([self.separator], part)][1:]).astype("<u4")


@lru_cache(maxsize=2)
def vocabulary(folder: str, name: str) -> Vocabulary:
    """The rank file ``name`` (``*.tiktoken``) in ``folder``."""
    return Vocabulary(os.path.join(folder, name))
