"""Phrases whose words belong together, per language, from exact counts over the whole corpus.

Every position of the corpus starts a suffix, of which the first four words matter. As in suffix tree
construction by vertical partitioning, the corpus is read once per prefix length. The first readings
count prefixes of one and of two words. A phrase is only as frequent as any part of it, so suffixes
are cut where two neighbouring words are too rare together. The remaining ones are dealt out in
groups of prefixes that fit a memory budget, prefixes too large for one group being dealt by their
further words. Each group then builds its part of the tree by itself: its sorted suffixes are the
leaves, and a phrase's count is the total of the leaves below it.

Words and languages are known by 64-bit hashes until the phrases are chosen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.key_filter import key_filter, passing
from crease.llm.storage import stored
from crease.llm.word_hashes import hash_spans, in_chunks, mix, parts, spans_outside

LONGEST = 4
GROUP_SUFFIXES = 1_000_000
"""A group of prefixes holds about this many suffixes at most."""
TALLY_ROWS = 1_500_000
"""A worker sums its counts over so many rows before it passes them on."""
UNKNOWN = "und"

_ENDS_PIECE = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), [ord(c) for c in " \t"])


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash of every word, whether a new piece starts with it, its text, its first and its last byte
    within the joined texts), A-Z taken as a-z."""
    if len(texts) == 1 and len(cut := parts(texts[0])) > 1:
        return _words_of_parts(cut)
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    starts, ends = spans_outside(_ENDS_WORD[data])
    breaks = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = breaks[starts[1:]] != breaks[ends[:-1] - 1]
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    return hash_spans(data, starts, ends, fold_case=True), new, owner, starts, ends


def _words_of_parts(cut: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of one long text, hashed part by part to bound the working memory."""
    done, offset, broken = [], 0, True
    for part in cut:
        words, new, owner, starts, ends = _words([part])
        marks = _ENDS_PIECE[np.frombuffer(part, dtype=np.uint8)]
        if len(words):
            new[0] = broken or marks[: starts[0]].any()
            broken = marks[ends[-1] :].any()
            done.append((words, new, owner, starts + offset, ends + offset))
        else:
            broken = broken or marks.any()
        offset += len(part) + 1
    return tuple(map(np.concatenate, zip(*done))) if done else _words([b""])


def _spelled(texts: list[bytes], starts: np.ndarray, ends: np.ndarray) -> list[str]:
    joined = b"\n".join(texts)
    return [joined[a:b].lower().decode() for a, b in zip(starts.tolist(), ends.tolist())]


class _Tally:
    """Sums ``n`` over rows with equal keys, a bounded number of rows at a time."""

    def __init__(self, *columns: str):
        self.columns, self.rows, self.size = columns, [], 0

    def add(self, *values: np.ndarray) -> Iterator[pd.DataFrame]:
        self.rows.append(values)
        self.size += len(values[0])
        if self.size > TALLY_ROWS:
            self._sum()
            if self.size > TALLY_ROWS // 2:
                yield from self.flush()

    def _sum(self) -> None:
        *keys, n = (np.concatenate(c) for c in zip(*self.rows))
        mixed = keys[0]
        for key in keys[1:]:
            mixed = mix(mixed + np.uint64(0x9E3779B97F4A7C15)) ^ key
        order = np.argsort(mixed)
        mixed = mixed[order]
        first = np.flatnonzero(np.concatenate(([True], mixed[1:] != mixed[:-1])))
        self.rows = [(*(key[order[first]] for key in keys), np.add.reduceat(n[order], first))]
        self.size = len(first)

    def flush(self) -> Iterator[pd.DataFrame]:
        if self.size:
            self._sum()
            *keys, n = self.rows[0]
            yield pd.DataFrame(dict(zip(self.columns, [*(k.view(np.int64) for k in keys), n])))
        self.rows, self.size = [], 0


def _language_key(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")


def _read(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Every group of texts with its words: (texts, key of each word in its language, whether a piece
    starts with it, its language, its first and last byte)."""
    for batch in batches:
        langs = np.array([_language_key(lang) for lang in batch["lang"]], dtype=np.uint64)
        for first, texts in in_chunks(batch["text"]):
            words, new, owner, starts, ends = _words(texts)
            if len(words):
                spoken = langs[first + owner]
                yield texts, mix(words ^ spoken), new, spoken, starts, ends


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tally = _Tally("word", "spoken", "n")
    for _, words, _, spoken, _, _ in _read(batches):
        yield from tally.add(words, spoken, np.ones(len(words), dtype=np.int64))
    yield from tally.flush()


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


def _count_pairs(frequent: np.ndarray):
    """Counts neighbours that may both be frequent words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tally = _Tally("first", "second", "n")
        for _, words, new, _, _, _ in _read(batches):
            known = passing(frequent, words)
            both = np.flatnonzero(known[:-1] & known[1:] & ~new[1:])
            yield from tally.add(words[both], words[both + 1], np.ones(len(both), dtype=np.int64))
        yield from tally.flush()

    return count


def _leaves(frequent: np.ndarray, large: np.ndarray, groups: int):
    """The suffixes of three words and more, cut where two words are too rare together, each with the
    group of its prefix. Every word of a frequent pair is also spelled, once a task."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tally, spelled = _Tally("prefixes", "first", "second", "third", "fourth", "n"), np.zeros(0, dtype=np.uint64)
        for texts, words, new, _, starts, ends in _read(batches):
            go_on = np.zeros(len(words), dtype=bool)
            pairs = _pair(words[:-1], words[1:])
            go_on[:-1] = ~new[1:] & passing(frequent, pairs)
            within = np.flatnonzero(go_on | np.concatenate(([False], go_on[:-1])))
            own, at = np.unique(words[within], return_index=True)
            fresh = ~np.isin(own, spelled, assume_unique=True)
            if fresh.any():
                own, at = own[fresh], within[at[fresh]]
                group = (own % np.uint64(groups)).view(np.int64)
                yield pd.DataFrame({"prefixes": group, "first": own.view(np.int64), "second": 0, "third": 0, "fourth": 0, "n": 0, "text": _spelled(texts, starts[at], ends[at])})
                spelled = np.concatenate((spelled, own)) if len(spelled) < TALLY_ROWS else own
            long = np.flatnonzero(go_on[:-1] & go_on[1:])
            first, second, third = words[long], words[long + 1], words[long + 2]
            fourth = np.where(go_on[long + 2], words[np.minimum(long + 3, len(words) - 1)], np.uint64(0))
            prefix = pairs[long]
            at = np.minimum(np.searchsorted(large, prefix), max(len(large) - 1, 0))
            deeper = large[at] == prefix if len(large) else np.zeros(len(prefix), dtype=bool)
            dealt = np.where(deeper, mix(_pair(prefix, third) + fourth), prefix) % np.uint64(groups)
            yield from (part.assign(text=None) for part in tally.add(dealt, first, second, third, fourth, np.ones(len(long), dtype=np.int64)))
        yield from (part.assign(text=None) for part in tally.flush())

    return find


def _subtree(leaves: pd.DataFrame) -> pd.DataFrame:
    """Totals of all nodes of three and four words below the prefixes of one group, and its spelled words."""
    spelled = leaves[leaves["second"] == 0].drop_duplicates("first")[["first", "second", "third", "fourth", "n", "text"]]
    leaves = leaves[leaves["second"] != 0]
    columns = [leaves[c].to_numpy() for c in ("first", "second", "third", "fourth")]
    order = np.lexsort(columns[::-1])
    columns, n = [c[order] for c in columns], leaves["n"].to_numpy()[order]
    changed = np.zeros(len(n), dtype=bool)
    changed[:1] = True
    nodes = [spelled]
    for depth, column in enumerate(columns, 1):
        changed[1:] |= column[1:] != column[:-1]
        if depth >= 3:
            at = np.flatnonzero(changed)
            node = pd.DataFrame({c: columns[i][at] if i < depth else 0 for i, c in enumerate(("first", "second", "third", "fourth"))})
            node["n"], node["text"] = np.add.reduceat(n, at) if len(n) else n, None
            nodes.append(node if depth == 3 else node[node["fourth"] != 0])
    return pd.concat(nodes)


_NODE = "first long, second long, third long, fourth long, n long, text string"


def phrase_counts(docs: DataFrame, least: int, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(phrases, words): every run of one to LONGEST words that occurs at least ``least`` times in the
    texts of one language, as ``words`` (array of word keys) with its count ``n``; and the language,
    the spelling and the language's number of words for the words of all such phrases of two and more."""
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = texts.mapInPandas(_count_words, "word long, spoken long, n long").groupBy("word", "spoken").agg(F.sum("n").alias("n"))
    words = stored(words, "phrase_words")
    common = words.where(F.col("n") >= least)
    totals = words.groupBy("spoken").agg(F.sum("n").alias("all_words"))

    pairs = texts.mapInPandas(_count_pairs(key_filter(common.select("word"))), "first long, second long, n long")
    pairs = stored(pairs.groupBy("first", "second").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrase_pairs")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"pair": _pair(b["first"].to_numpy().view(np.uint64), b["second"].to_numpy().view(np.uint64)).view(np.int64), "n": b["n"]})

    keys = pairs.mapInPandas(keyed, "pair long, n long")
    suffixes = pairs.agg(F.sum("n")).first()[0] or 0
    groups = max(-(-suffixes // GROUP_SUFFIXES), 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Fewer prefixes than groups can be larger than a group's share, so their list stays small.
    large = keys.where(F.col("n") > suffixes // groups).select("pair").toArrow()["pair"].to_numpy()
    leaves = texts.mapInPandas(
        _leaves(key_filter(keys.select("pair")), np.sort(large.view(np.uint64)), groups),
        "prefixes long, first long, second long, third long, fourth long, n long, text string",
    )
    nodes = leaves.groupBy("prefixes").applyInPandas(_subtree, _NODE)
    # Nodes above the words by which a large prefix was dealt have a part in several groups.
    nodes = nodes.groupBy("first", "second", "third", "fourth").agg(F.sum("n").alias("n"), F.max("text").alias("text"))
    nodes = stored(nodes.where((F.col("n") >= least) | F.col("text").isNotNull()), "phrase_nodes")
    longer = nodes.where(F.col("text").isNull()).select(F.filter(F.array("first", "second", "third", "fourth"), lambda w: w != 0).alias("words"), "n")
    phrases = common.select(F.array("word").alias("words"), "n").union(pairs.select(F.array("first", "second"), "n")).union(longer)

    languages = texts.select("lang").distinct()
    spoken = {r.lang: _language_key(r.lang) for r in languages.collect()}
    named = docs.sparkSession.createDataFrame([(l, k - 2**64 if k >= 2**63 else k) for l, k in spoken.items()], "lang string, spoken long")
    spelled = nodes.where(F.col("text").isNotNull()).select(F.col("first").alias("word"), "text")
    known = common.join(spelled, "word").join(totals, "spoken").join(named, "spoken").select("word", "lang", "text", "all_words")
    return phrases, stored(known, "phrase_spellings")


# --------------------------------------------------------------------------------------------
# Collocations


def collocations(
    docs: DataFrame, least: int = 30, longest: int = LONGEST, covered_percent: int = 80, top: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``longest`` words that occurs ``a`` >= ``least`` times is cut after each of its
    words; with ``l`` and ``r`` occurrences of its parts, a cut scores 2000000 a / (l + r), rounded
    down. The lowest-scoring cut counts, the earliest of equal ones. A phrase that lies in a longer
    one with at least ``covered_percent`` of its occurrences is left out. ``n`` counts the language's
    words. Equal scores go by ``a``, then by the phrase.

    Pieces end at ``. , ; : ! ?`` and line ends, words at spaces and tabs; only A-Z are lower-cased.
    Null texts are empty; texts without language count as ``und``. Repeated rows count each time.
    """
    if not 2 <= longest <= LONGEST:
        raise ValueError(f"phrases have 2 to {LONGEST} words")
    phrases, spellings = phrase_counts(docs, least, text, lang)
    phrases = phrases.where(F.size("words") <= longest)
    chosen = phrases.where(F.size("words") > 1).select("words", F.col("n").alias("a"))

    inner = chosen.where(F.size("words") > 2).select("a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inner = inner.select("a", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1), lambda i: F.slice("words", i, F.col("size")))).alias("words"))
    covers = inner.groupBy("words").agg(F.max("a").alias("cover"))
    kept = chosen.join(covers, "words", "left").where(F.col("cover").isNull() | (F.col("cover") * 100 < F.col("a") * covered_percent)).drop("cover")

    cuts = kept.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("right")
    )
    cuts = cuts.join(phrases.select(F.col("words").alias("left"), F.col("n").alias("l")), "left").join(
        phrases.select(F.col("words").alias("right"), F.col("n").alias("r")), "right"
    )
    cuts = cuts.withColumn("score", F.expr("(2000000BD * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))"))
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spelled = scored.select("words", "a", "cut", F.posexplode("words").alias("at", "word")).join(spellings, "word")
    spelled = spelled.groupBy("words", "a", "cut").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda w: w["text"]), " ").alias("phrase"),
        F.first("lang").alias("lang"), F.first("all_words").alias("n"),
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return spelled.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")
    )
