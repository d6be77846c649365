"""Token ids of byte-level BPE vocabularies."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import tiktoken

from panelcast.llm.packing import SPLIT

#: Runs of white space so long that the splitting pattern would overflow its stack.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}")


@lru_cache(maxsize=2)
def byte_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    There, a printable character stands for its own byte and the characters from 256 on for
    the other bytes in turn. Token ids are the order of merges.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}
    tokenizer = json.loads(vocabulary)
    special = {token["content"] for token in tokenizer["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in tokenizer["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text, however long; strings of special tokens are ordinary text.

    A long run of white space is one piece up to its last character, which belongs to
    what follows; such runs are encoded on their own.
    """
    ids: list[int] = []
    at = 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode_ordinary(text[at:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])
