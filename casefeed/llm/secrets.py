"""Find and mask credentials in documents.

Each rule is a regular expression. A Boolean trigram query derived from it is
answered by an inverted index over the block of documents at hand, and only the
documents left are searched with the expression itself; rules without mandatory
trigrams search every document. Blocks are independent, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefeed.llm.trigrams import BlockIndex, trigram_query, trigrams_of
from casefeed.llm.words import text_slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts if its ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    flags: int = re.ASCII
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: A private key with its body: up to the END line, or over the lines of key material where that is missing.
_LINE_BREAK = r"""(?:[\s>#"',]|\\[nrt])++"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_LINE_BREAK}[A-Za-z-]+:(?:(?!-----BEGIN )[^\n\\])*+)*(?:{_LINE_BREAK}[A-Za-z0-9+/=]{{16,}}+)+"
    r"""(?:(?:\r?\n|\\n)[ \t>]*[A-Za-z0-9+/=]++(?=["'\\\r\n]|\Z))?"""
    r"|)"
)
FURTHER_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # Only where a run of such characters begins, so a long run is searched once.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"://[^\s/:@]{1,100}:[^\s/:@]{3,100}@"),
)
RULES = BASE_RULES + FURTHER_RULES

SPAN_SCHEMA = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"


class Scanner:
    """Searches blocks of texts with a set of rules."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern, r.flags), trigram_query(r.pattern, r.flags)) for r in rules]
        self.index = BlockIndex(set().union(*(trigrams_of(q) for _, _, q in self.rules)))

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """Per text the (start, rule number, end) of all secrets, in that order."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for first, data, offsets in text_slices(texts):
            held = self.index.postings(data, offsets)
            decoded: dict[int, str] = {}
            for n, (rule, expression, query) in enumerate(self.rules):
                for d in self.index.candidates(query, held).nonzero()[0].tolist():
                    if d not in decoded:
                        decoded[d] = data[offsets[d] : offsets[d + 1]].tobytes().decode()
                    found[first + d] += [
                        (m.start(), n, m.end())
                        for m in expression.finditer(decoded[d])
                        if m.end(rule.group) - m.start(rule.group) >= rule.least
                    ]
        return [sorted(spans) for spans in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id and its secret spans by start, then rule order.

    Spans count characters and end before ``end``. A null or empty text has
    none; repeated rows are scanned each; other columns are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            spans = [
                [{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in found]
                for found in scanner.scan(batch.column(1))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, SPAN_SCHEMA)


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows and columns with each secret in ``text`` replaced by ``[kind]``; ``n_chars`` follows.

    Overlapping spans are masked together under the first one's kind. Texts
    without secrets, null ones included, stay as they are.
    """

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at)
            changed = {}
            for i, found in enumerate(scanner.scan(texts)):
                if found:
                    text, parts, done = texts[i].as_py(), [], 0
                    for start, n, end in found:
                        if start >= done:
                            parts += [text[done:start], f"[{rules[n].kind}]"]
                        done = max(done, end)
                    changed[i] = "".join(parts) + text[done:]
            if changed:
                new = texts.to_pylist()
                for i, text in changed.items():
                    new[i] = text
                batch = batch.set_column(at, batch.schema.field(at), pa.array(new, texts.type))
            yield batch

    masked = docs.mapInArrow(mask, docs.schema)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document in ``documents``: counts per base kind, a digest and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = [r.kind for r in BASE_RULES]

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_secrets(docs).select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(joined(of_kinds(*base)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


