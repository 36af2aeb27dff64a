"""Secret scan: fixed patterns, and novelty against a primed zstandard compressor.

Three patterns find assigned values, access keys and long hexadecimal strings. Beyond
them, long strings near sensitive words are measured: zstandard is primed with the
identifiers that the corpus uses near such words and with the code around the string,
and the bytes that the string then still adds show how unpredictable it is. Names and
paths compress; keys do not, and are reported. No copy of the string itself is primed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import numbered
from courtline.operators.partitioning import spread
from courtline.session import ship_by_value
from courtline.sources.tables import read_table

KINDS = ("assign", "access", "hex", "novel")  # the order of kinds that start together
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
SENSITIVE = r"passw|secret|token|api_?key|credential|private|bearer|authori[sz]ation|signature"
NEAR = re.compile(SENSITIVE, re.IGNORECASE)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z0-9 ]*-----.*?(?:-----END|\Z)", re.DOTALL)
WRAPPED = re.compile(r"\r?\n[A-Za-z0-9+/_=-]{16,}(?:\s|\Z)")  # the next line of data that fills whole lines
LAST_LINE = re.compile(r"(?:\s|\\[nr]){1,40}([A-Za-z0-9+/=]+)(?:\s|\\[nr]){1,40}-----END")  # of a key block, often short
IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]{3,39}")
REACH = 120  # characters after a sensitive word in which a string is looked at
AROUND = 1000  # characters on either side that prime the compressor
NOVELTY = 0.7  # bytes added for each byte of the string
DICTIONARY_SIZE = 2_000  # most used identifiers that prime the compressor
MARK = "[secret]"


def sensitive_identifiers(documents: DataFrame, text: str = "text", size: int = DICTIONARY_SIZE) -> list[str]:
    """The ``size`` identifiers that most texts use within reach of a sensitive word.

    Counted over all different texts; an identifier must stand in two at least. Strings
    that could be keys, and their parts, are left out, so that no key primes the compressor.
    """
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            found: list[str] = []
            keys: list[bytes] = []
            for value in texts.filter(pc.match_substring_regex(texts, f"(?i){SENSITIVE}")).to_pylist():
                plain = CANDIDATE.sub(lambda m: " " * len(m[0]) if mixed(m[0]) else m[0], value)
                near = {x for at in NEAR.finditer(value) for x in IDENTIFIER.findall(plain[at.start():at.end() + REACH])}
                found += near
                keys += [hashlib.md5(value.encode("utf-8", "replace")).digest()] * len(near)
            yield pa.record_batch([pa.array(found, pa.string()), pa.array(keys, pa.binary())], ["name", "key"])

    counted = (spread(documents.select(text)).mapInArrow(names, "name string, key binary").distinct()
               .groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    return [row["name"] for row in counted.orderBy(F.desc("n"), "name").limit(size).collect()]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of the fixed patterns' matches."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if NEAR.search(text) else []
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def novelty(text: str, start: int, end: int, names: bytes) -> float:
    """Compressed bytes that ``text[start:end]`` adds to its surroundings, per byte of it."""
    import zstandard

    size = end - start
    value = text[start:end].strip("=_-") or text[start:end]  # also where it stands without the sign before it
    before, after = (x.replace(value, "\n" * len(value)) for x in (text[max(0, start - AROUND - size):start], text[end:end + AROUND + size]))
    around = f"{before[-AROUND:]}\n{after[:AROUND]}".encode("utf-8", "replace")
    primed = zstandard.ZstdCompressionDict(names + around, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False)
    own = text[start:end].encode("utf-8", "replace")
    return (len(compressor.compress(own)) - len(compressor.compress(b""))) / max(len(own), 1)


def mixed(value: str) -> bool:
    """Whether a string looks drawn at random: letters with digits, or with upper case in places where no word begins."""
    if re.search("[0-9]", value):
        return bool(re.search("[A-Za-z]", value))
    vowels = len(re.findall("[aeiouAEIOU]", value))
    return 6 * len(re.findall("[a-z][A-Z]", value)) >= len(value) and 10 * vowels < 3 * len(value)


def merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of the places that ``spans`` cover, in order."""
    out: list[tuple[int, int]] = []
    for start, _, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def novel_spans(text: str, taken: list[tuple[int, int, int]], names: bytes) -> list[tuple[int, int, int]]:
    """Unpredictable strings near sensitive words or in the block of a private key, outside ``taken``.

    A string is looked at up to its end. Where ``taken`` covers a part of it, what is left is
    measured by itself; a string that a single sign joins to a secret is near it. Data that fills whole lines
    counts only in a key block.
    """
    words, word, reach, found = [m.span() for m in NEAR.finditer(text)], 0, -1, []
    blocks, block = [m.span() for m in KEY_BLOCK.finditer(text)], 0
    covered, cover, wrapped = merged(taken), 0, -1

    def secret(start: int, end: int) -> bool:
        return end - start >= 16 and mixed(text[start:end]) and novelty(text, start, end, names) >= NOVELTY

    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while word < len(words) and words[word][1] <= start:
            reach, word = max(reach, words[word][1] + REACH), word + 1
        parts = [(start, end)] if start <= reach else []
        while word < len(words) and words[word][1] < end:  # a value joined to its name
            after = words[word][1]
            reach, word = max(reach, after + REACH), word + 1
            parts.append((after, min(end, words[word][0]) if word < len(words) else end))
        while block < len(blocks) and blocks[block][1] <= start:
            block += 1
        inside = block < len(blocks) and blocks[block][0] < start
        follows = wrapped == start
        line = WRAPPED.match(text, end)
        wrapped = end + line[0].index("\n") + 1 if line else -1
        while cover < len(covered) and covered[cover][1] <= start:
            cover += 1
        if cover < len(covered) and covered[cover][0] < end:
            at = start
            while cover < len(covered) and covered[cover][0] < end:
                found += [(at, 3, covered[cover][0])] if secret(at, covered[cover][0]) else []
                at = covered[cover][1]
                if at >= end:
                    break
                cover += 1
            found += [(at, 3, end)] if at < end and secret(at, end) else []
            continue
        if inside or (found and found[-1][2] + 1 == start and not text[start - 1].isspace()):
            parts = [(start, end)]
        elif follows or line:
            continue
        first = next((first for first, last in parts if secret(first, last)), None)
        if first is not None:
            rest = LAST_LINE.match(text, end) if inside else None
            found += [(first, 3, end)] + ([(rest.start(1), 3, rest.end(1))] if rest and len(rest[1]) < 16 else [])
    return found


def scan_secrets(documents: DataFrame, identifiers: list[str], text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` plus ``spans``: kind, start and end (characters, end exclusive) of
    every secret, in order of start and kind. NULL and empty texts have none."""
    keep = keep or []
    names = "\n".join(reversed(identifiers)).encode()
    rows = spread(documents.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.col(text).alias("text")))
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            texts = pc.fill_null(batch.column("text"), "")
            near = pc.match_substring_regex(texts, f"(?i){SENSITIVE}").to_pylist()
            for value, sensitive in zip(texts, near, strict=True):
                value = value.as_py()
                spans = pattern_spans(value)
                if sensitive:
                    spans += novel_spans(value, spans, names)
                found.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)])
            yield pa.record_batch([*batch.columns[:-1], pa.array(found, pa.list_(item))],
                                  [*batch.schema.names[:-1], "spans"])

    kinds = "".join(f"k{i} {documents.schema[c].dataType.simpleString()}, " for i, c in enumerate(keep))
    return rows.mapInArrow(scan, f"{kinds}spans array<struct<kind: string, start: int, end: int>>").toDF(*keep, "spans")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by a mark; overlapping spans give one mark."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(held: Column, span: Column) -> Column:
        gap = F.substring(text, held["at"] + 1, F.greatest(span["start"] - held["at"], F.lit(0)))
        mark = F.when(span["start"] >= held["at"], F.concat(gap, F.lit(MARK))).otherwise(F.lit(""))
        return F.struct(F.concat(held["done"], mark).alias("done"), F.greatest(held["at"], span["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda held: F.concat(
        held["done"], F.substring(text, held["at"] + 1, F.lit(2_147_483_647))))


def redact_documents(documents: DataFrame, identifiers: list[str], text: str = "text",
                     characters: str = "n_chars") -> DataFrame:
    """All rows of ``documents`` with every secret of ``text`` replaced by a mark.

    Other columns are unchanged, except that ``characters`` counts the new text where a
    mark was set.
    """
    plain = numbered(documents)
    place = dict(zip(documents.columns, plain.columns, strict=True))
    found = scan_secrets(plain, identifiers, text=place[text], keep=plain.columns)
    marked = F.size("spans") > 0
    clean = found.withColumn(place[text], F.when(marked, redact(F.col(place[text]), F.col("spans"))).otherwise(F.col(place[text])))
    size = F.length(place[text]).cast(documents.schema[characters].dataType)
    counted = clean.withColumn(place[characters], F.when(marked, size).otherwise(F.col(place[characters])))
    return counted.select(*plain.columns).toDF(*documents.columns)


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    documents = read_table(spark, tables_dir, "documents")
    found = scan_secrets(documents, sensitive_identifiers(documents), keep=["doc_id"])
    fixed = F.filter("spans", lambda x: x["kind"] != "novel")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(_digest(fixed), 256).alias("base_sha256"),
                        _digest(F.col("spans")).alias("spans"), count("novel"))


ship_by_value(__name__)
