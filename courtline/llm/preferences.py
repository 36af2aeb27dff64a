"""Preference formatting for pairs of a chosen and a rejected conversation.

The longest common prefix of turns is rendered once as the prompt. What follows is each
side's completion, tokenized, with a mask that is 1 on what the assistant says (its text
and the closing marker) and 0 on turn headers and other roles' turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.tokens import encoder, read_vocabulary, tokenizer_file
from courtline.session import ship_by_value

SIDES = ("chosen", "rejected")
HEADER, CLOSE = "<|{role}|>\n", "<|end|>\n"
PAIRS_READ, TOKENS_HELD = 16, 1 << 18  # what a task unpacks at a time, and holds before it hands pairs on


def segments(turns: list[dict]) -> list[tuple[str, int]]:
    """Pieces of the rendered turns and whether the loss counts them.

    Marker openings inside a role or text get a space, so no text can forge a turn.
    """
    out = []
    for turn in turns:
        role, text = turn["role"].replace("<|", "< |"), turn["text"].replace("<|", "< |")
        out += [(HEADER.format(role=role), 0), (text + CLOSE, int(role == "assistant"))]
    return out


def shared_turns(one: list[dict], other: list[dict]) -> int:
    """Length of the longest common prefix of two lists of turns."""
    n = 0
    while n < min(len(one), len(other)) and one[n] == other[n]:
        n += 1
    return n


def in_batches(pairs: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``TOKENS_HELD`` tokens, each handed on before the next pair is rendered."""
    out, tokens = [], 0
    for pair in pairs:
        out.append(pair)
        tokens += sum(len(pair[f"{part}_ids"]) for part in ("prompt", *SIDES))
        if tokens >= TOKENS_HELD:
            yield pa.RecordBatch.from_pylist(out, schema)
            out, tokens = [], 0
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)


def format_preferences(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per pair from ``turns`` (``pair``, ``side``, ``turn``, ``role``, ``text``).

    Returns ``pair``, ``shared_turns``, the texts ``prompt``, ``chosen`` and ``rejected``,
    ``prompt_ids``, and for either side ``_ids`` and ``_mask``. Rows without a pair or with
    another side are ignored. Repeated rows count once; several rows of one turn stand in
    order of role and text. A NULL role is ``user``, a NULL text is empty, a NULL turn comes
    first. A pair of equal conversations, or one that lacks a side, has empty completions
    where nothing is left.
    """
    shared = turns.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer or tokenizer_file()))
    rows = (turns.select("pair", "side", "turn", F.coalesce("role", F.lit("user")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .where(F.col("pair").isNotNull() & F.col("side").isin(*SIDES)).distinct())

    def turns_of(side: str):
        said = F.array_sort(F.collect_list(F.when(F.col("side") == side, F.struct("turn", "role", "text"))))
        return F.transform(said, lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias(side)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)

        def masked(turns: list[dict]) -> tuple[str, np.ndarray, np.ndarray]:
            ids, mask = [], []
            parts = segments(turns)
            for text, counts in parts:
                got = encode(text)
                ids += got
                mask += [counts] * len(got)
            return "".join(text for text, _ in parts), np.array(ids, np.int32), np.array(mask, np.int32)

        def rendered(row: dict) -> dict:
            n = shared_turns(row["chosen"], row["rejected"])
            prompt, prompt_ids, _ = masked(row["chosen"][:n])
            held = {"pair": row["pair"], "shared_turns": n, "prompt": prompt, "prompt_ids": prompt_ids}
            for side in SIDES:
                held[side], held[f"{side}_ids"], held[f"{side}_mask"] = masked(row[side][n:])
            return held

        yield from in_batches((rendered(row) for batch in batches for start in range(0, len(batch), PAIRS_READ)
                               for row in batch.slice(start, PAIRS_READ).to_pylist()), schema)

    ids = pa.list_(pa.int32())
    kind = turns.schema["pair"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([("pair", to_arrow_type(kind)), ("shared_turns", pa.int32()), ("prompt", pa.string()),
                        ("chosen", pa.string()), ("rejected", pa.string()), ("prompt_ids", ids), ("chosen_ids", ids),
                        ("chosen_mask", ids), ("rejected_ids", ids), ("rejected_mask", ids)])
    return rows.groupBy("pair").agg(*[turns_of(side) for side in SIDES]).mapInArrow(
        render, f"pair {kind.simpleString()}, shared_turns int, prompt string, chosen string, rejected string, "
                "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<int>, rejected_ids array<int>, "
                "rejected_mask array<int>")


ship_by_value(__name__)
