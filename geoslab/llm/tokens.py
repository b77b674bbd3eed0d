"""Token ids of whole texts, with a cache of words that have been encoded before."""

from __future__ import annotations

import base64
import re
from pathlib import Path

import numpy as np
import tiktoken

#: How the vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words with the space before them, and the rest of the white space: PATTERN never splits across these.
_UNITS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall

CACHED = 300_000
CACHED_LENGTH = 64


class Encoder(dict):
    """Maps a unit of text to its ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, ranks_file: str):
        lines = Path(ranks_file).read_bytes().splitlines()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, unit: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(unit), "<u4").tobytes()
        if len(unit) <= CACHED_LENGTH:
            if len(self) >= CACHED:
                self.clear()
            self[unit] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _UNITS(text)))


_encoders: dict[str, Encoder] = {}


def encoder(ranks_file: str) -> Encoder:
    """The encoder of a rank file, made once in each worker process."""
    if ranks_file not in _encoders:
        _encoders[ranks_file] = Encoder(ranks_file)
    return _encoders[ranks_file]
