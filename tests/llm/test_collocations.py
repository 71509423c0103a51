"""Phrase mining against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from casefeed.llm.collocations import collocations
from casefeed.llm.frequent import Summary, counters_in


def brute_force(rows: list[tuple], longest: int, least: int, best: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    words_of: Counter = Counter()
    for text, lang in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            words_of[lang] += len(words)
            for length in range(1, longest + 1):
                found.update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    result = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in kept.items():
            inside = (q for q in kept if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * kept[q] >= 50 * a for q in inside):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, words_of[lang], -score))
    return sorted(result)


def made_up_texts() -> list[tuple]:
    """Random words with planted phrases, null and odd texts, made up for this test."""
    rng = random.Random(5)
    words = ["ab", "Cd", "é", "ÉF", "g-h", " x", "日本", "k", "m", "nn", "\x01"]
    rows = []
    for i in range(300):
        text = ""
        for _ in range(rng.randint(0, 60)):
            text += "New  York\tcity" if rng.random() < 0.05 else rng.choice(words)
            text += rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!?", " "])
        rows.append((text, rng.choice(["en", "en", "en", "fr", None, "und"])))
    return [*rows, *rows[:20], (None, "en"), ("", "de"), (" \t\n", None), ("aa aa aa aa " * 3000, "de")]


def test_collocations_equal_a_count_of_every_phrase(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, n long, phrase string")
    for longest, least, best in ((3, 10, 2000), (4, 3, 25)):
        found = collocations(docs, longest, least, best=best)
        assert dict(found.dtypes)["rank"] == "bigint"
        assert sorted(map(tuple, found.collect())) == brute_force(rows, longest, least, best)


def test_a_very_long_text_is_counted_whole(spark):
    rows = [("new york, new york, city of new york\n" * 200_000 + "end" + " x" * 5_000_000, "en")]
    found = collocations(spark.createDataFrame(rows, "text string, lang string")).select("phrase", "a", "l", "r", "n")
    n = 8 * 200_000 + 1 + 5_000_000
    assert ("x x", 4_999_999, 5_000_000, 5_000_000, n) not in map(tuple, found.collect())  # inside x x x
    assert {("x x x", 4_999_998, 5_000_000, 4_999_999, n), ("new york", 600_000, 600_000, 600_000, n)} <= set(map(tuple, found.collect()))


def test_no_texts_give_no_phrases(spark):
    docs = spark.createDataFrame([(None, "en"), ("", None)], "text string, lang string")
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0


def test_frequent_keys_survive_a_full_summary():
    rng = np.random.default_rng(3)
    stream = np.concatenate([np.repeat(np.arange(50), 10), 50 + np.arange(20_000), rng.integers(50, 9_000, 5_000)])
    rng.shuffle(stream)
    counts = np.bincount(stream)
    summary = Summary(len(stream) // 10 + 1)
    for part in np.array_split(stream, 40):
        keys, n = np.unique(part, return_counts=True)
        summary.add(keys.astype(np.uint32), n)
        summary.merge()
    held = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
    assert len(held) <= summary.capacity and 0 < summary.lost < 10
    for key in np.flatnonzero(counts >= 10).tolist():
        assert counts[key] - summary.lost <= held[key] <= counts[key]


def test_counters_of_a_partition_are_read_in_place():
    # A batch may hold a whole hash partition, so a copy of its keys would double what a task needs.
    keys = [np.arange(5, dtype=np.uint32), np.arange(7, 9, dtype=np.uint32)]
    counts = [np.arange(1, 6, dtype=np.uint8), np.array([10, 3], dtype=np.uint8)]
    batch = pa.record_batch(
        [pa.array([3, 4], pa.int32()), *(pa.array([x.tobytes() for x in column], pa.binary()) for column in (keys, counts))],
        ["bucket", "keys", "counts"],
    )
    held = np.frombuffer(batch.column(1).buffers()[2], dtype=np.uint8)
    rows = list(counters_in(batch, np.dtype(np.uint8)))
    assert [(b, k.tolist(), c.tolist()) for b, k, c in rows] == [(3, [0, 1, 2, 3, 4], [1, 2, 3, 4, 5]), (4, [7, 8], [10, 3])]
    assert all(np.shares_memory(k, held) for _, k, _ in rows)
