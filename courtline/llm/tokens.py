"""Byte-pair tokenizers from their published file, ready to ship to tasks."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from courtline.session import ship_by_value

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
BLANKS = re.compile(r"\s{10000}")  # the faster encoder fails on much longer runs of white space
# Letters come first and alternatives without a lookahead form one group: the same pieces as in GPT-2's order, found in half the time.
SPLIT = r"""(?: ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER) -> str:
    """A tokenizer's file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int], str]:
    """Token bytes, special tokens and the text of a byte-level BPE file in JSON form.

    Such files write each byte as one printable character: itself where it prints,
    otherwise the next free character from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        held = file.read()
    content = json.loads(held)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return ranks, special, held


def encoder(vocabulary: tuple[dict[bytes, int], dict[str, int], str], plain: bool = False,
            arrays: bool = False) -> Callable[[str], list[int] | np.ndarray]:
    """A function from text to its token ids; special tokens' strings become
    their ids, or are ordinary text if ``plain``. The ids are a list, or with ``arrays`` (faster for long texts) an
    array of unsigned 32-bit integers."""
    import tiktoken
    from tokenizers import Tokenizer

    ranks, special, held = vocabulary
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={} if plain else special)
    whole: list[Tokenizer] = []

    def encode(text: str) -> list[int] | np.ndarray:
        if len(text) >= 10_000 and BLANKS.search(text):
            if not whole:
                whole.append(Tokenizer.from_str(held))
                whole[0].encode_special_tokens = plain
            ids = whole[0].encode(text, add_special_tokens=False).ids
            return np.array(ids, np.uint32) if arrays else ids
        if arrays:
            return encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        if not plain and any(mark in text for mark in special):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode


def read_pieces(path: str) -> tuple[bytes, list[bytes]]:
    """The content of a sentence-piece model and the text bytes of each of its pieces.

    Pieces that hold a blank after another character are refused: ``word_starts`` cuts there.
    """
    from sentencepiece import SentencePieceProcessor

    with open(path, "rb") as file:
        content = file.read()
    model = SentencePieceProcessor(model_proto=content)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any("\u2581" in name.lstrip("\u2581") for name in names):
        raise ValueError(f"{path} has pieces that reach over the start of a word")
    return content, [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("\u2581", " ").encode()
                     for i, name in enumerate(names)]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where rows of UTF-8 text can be cut so that a tokenizer gives the pieces the same ids as the whole.

    A cut is at the start of every row and at blanks that follow a character that is surely
    no white space, unless only blanks follow to the end of the row. No token of the
    supported vocabularies holds such a place.
    """
    blank = np.flatnonzero(data[1:] == 0x20) + 1
    one, two, three = (data[np.maximum(blank - k, 0)] for k in (1, 2, 3))
    solid = (one > 0x20) & (one < 0x7F)
    solid |= (one >= 0x80) & (two >= 0xC3) & (two < 0xE0)
    solid |= (one >= 0x80) & (two >= 0x80) & (two < 0xC0) & ((three == 0xE0) | (three >= 0xE4) & (three < 0xF0))
    cut = np.zeros(len(data) + 1, bool)
    cut[blank[solid]] = True
    written = np.flatnonzero(data != 0x20)
    last = np.searchsorted(written, offsets[1:]) - 1
    cut[written[last[last >= 0]] + 1] = False
    cut[offsets[:-1]] = True
    return np.flatnonzero(cut[:-1])


def distinct_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The number of each piece of ``data`` among the distinct pieces, and those as strings."""
    ends = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
    return pieces.indices.to_numpy(), pieces.dictionary


ship_by_value(__name__)
