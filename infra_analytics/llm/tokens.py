"""Token ids of a byte-level BPE vocabulary, with a bounded memory of words seen before."""

from __future__ import annotations

import base64

import numpy as np
import regex
import tiktoken

#: How the vocabulary's tokenizer splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
REMEMBERED = 200_000
_SPLIT = regex.compile(PATTERN)


class BpeTokenizer:
    """``ranks`` is the content of a rank file: one base64 token and its id a line. ``added`` are tokens
    beside it that stand for themselves: wherever a text spells one out, it is that token.

    Merges never cross the pieces of PATTERN, and texts repeat most of theirs, so each piece is merged
    once and its ids are looked up from then on.
    """

    def __init__(self, ranks: bytes, added: dict[str, int]) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encode = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
        self._seen: dict[str, bytes] = {}
        self._added = {token: np.array([i], "<u4").tobytes() for token, i in added.items()}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def ids(self, text: str) -> np.ndarray:
        """Ids as little-endian unsigned 32-bit numbers."""
        if len(self._seen) > REMEMBERED:
            self._seen.clear()
        seen, out = self._seen, []
        for part in self._cut.split(text) if self._cut else [text]:
            if part in self._added:
                out.append(self._added[part])
                continue
            for piece in _SPLIT.findall(part):
                ids = seen.get(piece)
                if ids is None:
                    ids = seen[piece] = np.array(self._encode(piece), "<u4").tobytes()
                out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")
