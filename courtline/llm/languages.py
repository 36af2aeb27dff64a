"""Language identification by multilingual mixture inference.

Every word of a text gets a likelihood under each language from byte n-gram counts.
Expectation-maximisation then estimates the text's language proportions, and the set
of languages is the one with the best penalised likelihood: starting from all of them,
the least used language is dropped as long as the penalty saved exceeds the fit lost.

The model is fitted on at most ``max_rows`` labelled texts per language, picked by a
hash of the row id. Predictions read the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import Chunk, chunks
from courtline.operators.partitioning import spread
from courtline.session import ship_by_value
from courtline.sources.tables import read_table

MAX_ROWS = 20_000
ORDERS = (3, 4)
BUCKETS = 1 << 16
PENALTY = 2.0
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Log-likelihood of each hashed n-gram (rows: order, then bucket) under each language."""

    languages: list[str]
    prior: np.ndarray
    table: np.ndarray


def _letters() -> np.ndarray:
    """Per byte: the lower-case letter or non-ASCII byte, else a blank."""
    table = np.full(256, 0x20, np.uint8)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(0x61, 0x7B)
    table[0x80:] = np.arange(0x80, 0x100)
    return table


LETTERS = _letters()


def ngrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets (a row per order, a column per letter), word starts among those
    letters, and word offsets of each text."""
    ends = chunk.offsets
    data = np.full(len(chunk.data) + chunk.rows + max(ORDERS), 0x20, np.uint8)
    row = np.repeat(np.arange(chunk.rows), np.diff(ends))
    place = np.arange(len(chunk.data)) + row + 1  # a blank before every text
    data[place] = LETTERS[chunk.data]
    at = np.flatnonzero(data != 0x20)
    code, out = np.zeros(len(at), np.uint32), []
    for k in range(max(ORDERS)):
        code = code * np.uint32(0x01000193) + data[at - 1 + k] + np.uint32(1)
        if k + 1 in ORDERS:
            out.append(((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32)
                       + np.int32(len(out) * BUCKETS))
    words = np.flatnonzero(data[at - 1] == 0x20)
    first = at[words]
    limits = np.concatenate([ends[:-1] + np.arange(chunk.rows), [len(data)]])
    return np.stack(out), words, np.searchsorted(first, limits)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for language in pc.unique(table["lang"]).to_pylist():
            total = counts.setdefault(language, np.zeros(len(ORDERS) * BUCKETS, np.int64))
            for chunk in chunks(table.filter(pc.equal(table["lang"], language))["text"]):
                total += np.bincount(ngrams(chunk)[0].ravel(), minlength=len(total))
    for language, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.record_batch({"lang": pa.array([language] * len(used), pa.string()),
                               "bucket": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})


def fit(labelled: DataFrame, max_rows: int = MAX_ROWS) -> LanguageModel:
    """Fit on columns ``id``, ``text`` and ``lang``; rows with a NULL among them are ignored.

    At most about ``max_rows`` texts of each language are read.
    """
    rows = labelled.select("id", "text", "lang").dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((len(ORDERS) * BUCKETS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max_rows / n))])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    counts = (spread(sample.select("text", "lang"))
              .mapInArrow(_count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(sizes)
    table = np.full((len(ORDERS) * BUCKETS, len(languages)), 0.5)
    place = pc.index_in(counts["lang"], pa.array(languages)).to_numpy()
    table[counts["bucket"].to_numpy(), place] += counts["n"].to_numpy()
    for k in range(len(ORDERS)):
        part = table[k * BUCKETS:(k + 1) * BUCKETS]
        part /= part.sum(0)
    prior = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, prior / prior.sum(), np.log(table).astype(np.float32))


def mixtures(fit_of_word: np.ndarray, starts: np.ndarray, prior: np.ndarray,
             penalty: float = PENALTY, rounds: int = 3) -> np.ndarray:
    """Language proportions of each text (a row each) from its words' log-likelihoods.

    ``starts`` are the first words of the texts, none of them empty.
    """
    count, languages = np.diff(np.append(starts, len(fit_of_word))), fit_of_word.shape[1]
    like = np.ascontiguousarray(fit_of_word.T, np.float32)  # one row per language: long contiguous runs
    like = np.exp(like - like.max(0)) + np.float32(1e-30)
    prior = prior.astype(np.float32)[:, None]
    share = np.repeat(prior, len(starts), 1)
    best, best_score = share, np.full(len(starts), -np.inf)
    for size in range(languages, 0, -1):
        for _ in range(rounds):
            part = like * np.repeat(share, count, 1)
            total = part.sum(0)
            part /= total
            share = np.add.reduceat(part, starts, 1) + prior * (share > 0)
            share /= share.sum(0)
        score = np.add.reduceat(np.log(total), starts) - penalty * (size - 1) * np.log(count + 1.0)
        better = score > best_score
        best, best_score = np.where(better, share, best), np.where(better, score, best_score)
        if size > 1:
            share[np.where(share > 0, share, np.inf).argmin(0), np.arange(len(starts))] = 0
            share /= share.sum(0)
    return best.T.astype(float)


def predict(documents: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` plus ``lang_pred``, ``score`` (the main language's share, 0 to 1)
    and ``languages`` (the selected set, largest share first).

    A text that is NULL or holds no letter gets ``und``, score 0 and an empty set; so does
    every text if the model knows no language.
    """
    keep = keep or []
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((model.languages, model.prior, model.table))
    rows = spread(documents.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.col(text).alias("text")))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, prior, table = shared.value
        names = np.array(languages, object)
        for batch in batches:
            predicted, scores, sets = [UNDETERMINED] * len(batch), np.zeros(len(batch)), [""] * len(batch)
            texts = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for chunk in chunks(texts) if len(names) else ():
                grams, words, offsets = ngrams(chunk)
                live = np.flatnonzero((np.diff(offsets) > 0) & lettered[chunk.first:chunk.first + chunk.rows])
                if not len(live):
                    continue
                fit_of_letter = table.take(grams[0], 0)
                for column in grams[1:]:
                    fit_of_letter += table.take(column, 0)
                fit_of_word = np.add.reduceat(fit_of_letter, words) / len(grams)
                used = np.diff(offsets) > 0
                shares = mixtures(fit_of_word, offsets[:-1][used], prior)[np.cumsum(used)[live] - 1]
                order = np.argsort(-shares, 1, kind="stable")
                for i, ranks, share in zip(live + chunk.first, order, shares, strict=True):
                    predicted[i], scores[i] = names[ranks[0]], share[ranks[0]]
                    sets[i] = ",".join(names[ranks[share[ranks] > 0]])
            yield pa.record_batch([*batch.columns[:-1], pa.array(predicted, pa.string()),
                                   pa.array(np.clip(scores, 0, 1)), pa.array(sets, pa.string())],
                                  [*batch.schema.names[:-1], "lang_pred", "score", "languages"])

    kinds = ", ".join(f"k{i} {documents.schema[c].dataType.simpleString()}" for i, c in enumerate(keep))
    out = rows.mapInArrow(label, f"{kinds}{', ' if kinds else ''}lang_pred string, score double, languages string")
    return out.toDF(*keep, "lang_pred", "score", "languages")


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled rows outside the held-out quarter."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(documents.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return (predict(documents, model, keep=["doc_id"])
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "languages"))


ship_by_value(__name__)
