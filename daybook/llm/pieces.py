"""Texts as pieces between spaces, and a bounded memory of pieces already encoded.

A tokenizer that cuts a text into words never joins what lies on the two
sides of a space followed by a visible character.  A text is therefore
encoded piece by piece, and frequent pieces are encoded once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

#: Characters of text handled at a time; a longer text is handled alone.
BLOCK_CHARS = 2_000_000

_CUT = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?:\s|$)")


def pieces_of(text: str) -> list[str]:
    """Cut ``text`` at each space before a visible character and drop that space.

    The first piece has no space before it; a space is put in front of it as
    a mark, which no other piece starts with.
    """
    found = _CUT.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
    found[0] = " " + found[0]
    return found


class PieceMemory:
    """Encoded pieces in two generations of at most ``limit`` pieces each.

    ``encode_new`` turns a list of unseen pieces into their encoded bytes.
    When the young generation is full it becomes the old one, and the old one
    is forgotten; a piece met again moves back to the young generation.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]], limit: int = 250_000):
        self.encode_new = encode_new
        self.limit = limit
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The encoded bytes of each text, given as its pieces."""
        if len(self.young) >= self.limit:
            self.old, self.young = self.young, {}
        young, old = self.young, self.old
        unseen = set().union(*texts).difference(young)
        back = {piece: old[piece] for piece in unseen if piece in old}
        young.update(back)
        new = [piece for piece in unseen if piece not in back]
        young.update(zip(new, self.encode_new(new)))
        get = young.__getitem__
        return [b"".join(map(get, pieces)) for pieces in texts]


def text_blocks(batches: Iterable[pa.RecordBatch], chars: int = BLOCK_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts (null as empty) of two-column batches, about ``chars`` characters at a time."""
    ids: list[int] = []
    texts: list[str] = []
    held = 0
    for batch in batches:
        for start in range(0, batch.num_rows, 128):
            for doc_id, text in zip(batch.column(0).slice(start, 128).to_pylist(), batch.column(1).slice(start, 128).to_pylist()):
                ids.append(doc_id)
                texts.append(text or "")
                held += len(texts[-1])
                if held >= chars:
                    yield ids, texts
                    ids, texts, held = [], [], 0
    if ids:
        yield ids, texts
