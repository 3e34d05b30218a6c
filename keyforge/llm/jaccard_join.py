"""Groups of documents whose sets of word shingles are alike.

Two sets that overlap enough share tokens early on if both are read in one
order, rare tokens first: of two sets with an overlap of at least t, the first
``n - t + m`` tokens have m in common, for every m. A longer prefix meets more
sets, but each has to share more tokens before it is verified. Every document
takes the m at which reading and verifying its candidates is estimated to cost
least; a pair is held to the smaller m of the two.

Equal sets take part once. Most documents resemble none: they are left out
first, by prefixes in hash order, so that only the others' tokens are counted
and joined whole. Sets of a large group first meet a few members for each token;
after that only pairs that aren't yet in one group are joined, over the tokens
that more than one group has. Most pairs just short of the similarity are told
by their sketches in that join. No step drops a pair that reaches the similarity.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from keyforge.llm.common import per_chunk, read_table, stored, utf8
from keyforge.llm.components import connected_components

SHINGLE_WORDS = 4
MIN_PERCENT = 85  # of the union that two sets have in common
MAX_MATCHES = 8  # the largest m a document can take
HEADS = 3  # members of a token's list that all others are compared with first
_VERIFY = 0.25  # cost of comparing one token of a candidate, in rows joined
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REMEMBERED_WORDS = 1_000_000
_BINS = 1024
_SKETCH = [f"sketch{k}" for k in range(_BINS // 64)]
_FOLDED = [f"folded{k}" for k in range(4)]  # the same in 256 bins, for rows that are many


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_WORDS = _WordHashes()


def shingle_set(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted, distinct 64-bit hashes of a text's shingles; a text with fewer
    words has one shingle, and one without words has none."""
    if len(_WORDS) > _REMEMBERED_WORDS:
        _WORDS.clear()
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = mixed * _MULTIPLIER + hashes[k : len(hashes) - size + 1 + k]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _MULTIPLIER)


def _least_overlap(n, percent: int):
    """What a set of n tokens has in common at least with any set it is linked to."""
    return (n * percent + 99) // 100


def _first_matches(n, percent: int):
    """The m for prefixes in hash order; never less for a larger set."""
    return max(1, (n - _least_overlap(n, percent)) // 2)


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """Whether each bin holds an odd number of tokens. Two sets differ in at
    least as many tokens as their sketches in bins."""
    return np.packbits(np.bincount((tokens & np.uint64(_BINS - 1)).astype(np.int64), minlength=_BINS) & 1).view(np.int64)


def _folded() -> list[Column]:
    """A set's sketch with every 256th bin put together."""
    return [reduce(Column.bitwiseXOR, map(F.col, _SKETCH[k :: len(_FOLDED)])).alias(name) for k, name in enumerate(_FOLDED)]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)))


def _summaries(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(id, hash, n, set, tokens)`` of rows with an id, a text and its hash:
    the set's size, a hash of all of it, and its first tokens."""

    def work(rows: pa.RecordBatch) -> dict:
        sets = [shingle_set(text, size) for text in rows.column("text").to_pylist()]
        prefixes = [s[: len(s) - _least_overlap(len(s), percent) + _first_matches(len(s), percent)] for s in sets]
        names = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
        known = {"id": rows.column("id"), "hash": rows.column("hash")}
        return known | {"n": pa.array(map(len, sets), pa.int64()), "set": names, "tokens": _lists(prefixes)}

    kind = docs.schema["id"].dataType.simpleString()
    return per_chunk(docs, "text", work, f"id {kind}, hash long, n long, `set` long, tokens array<long>")


def _whole_sets(docs: DataFrame, size: int) -> DataFrame:
    """``(set, n, tokens)`` and the sketch of rows with columns ``set`` and ``text``."""

    def work(rows: pa.RecordBatch) -> dict:
        sets = [shingle_set(text, size) for text in rows.column("text").to_pylist()]
        sketches = np.array([_sketch(s) for s in sets]).T
        measures = {"set": rows.column("set"), "n": pa.array(map(len, sets), pa.int64()), "tokens": _lists(sets)}
        return measures | {name: pa.array(bits) for name, bits in zip(_SKETCH, sketches)}

    return per_chunk(docs, "text", work, f"`set` long, n long, tokens array<long>, {', '.join(f'{s} long' for s in _SKETCH)}")


def _met_elsewhere(sets: DataFrame) -> DataFrame:
    """``(set, n, token, sets)`` for every token that more than one set has, with their number."""
    spread = sets.select("set", "n", F.explode("tokens").alias("token"))
    return spread.withColumn("sets", F.count("*").over(Window.partitionBy("token"))).where("sets > 1")


def prefix_matches(counts: np.ndarray, least: int) -> int:
    """The m at which a document's candidates are estimated to cost least.

    ``counts`` says how many sets have each of its shared tokens, rising. At m,
    ``rows`` sets are met, and at most one in m of them shares m tokens.
    """
    first = len(counts) - least
    matches = np.arange(1, min(MAX_MATCHES, least) + 1)
    rows = np.cumsum(counts - 1)[first + matches - 1]
    return int(matches[np.argmin(rows * (1 + _VERIFY * len(counts) / matches))])


def _prefixes(shared: DataFrame, percent: int) -> DataFrame:
    """``(set, n, matches, token, after)``: the tokens by which each set is
    found; ``after`` is the number of its tokens that follow."""

    def work(rows: pa.RecordBatch) -> dict:
        out = {name: [] for name in ("set", "n", "matches", "token", "after")}
        for name, n, found in zip(*(rows.column(c).to_pylist() for c in ("set", "n", "found"))):
            least = _least_overlap(n, percent)
            matches = prefix_matches(np.array([f["sets"] for f in found]), least)
            length = len(found) - least + matches
            for place, token in enumerate(found[:length], 1):
                out["after"].append(len(found) - place)
                out["token"].append(token["token"])
            for column, value in (("set", name), ("n", n), ("matches", matches)):
                out[column] += [value] * length
        return {name: pa.array(values, pa.int64()) for name, values in out.items()}

    def run(batches):
        for rows in batches:
            yield pa.RecordBatch.from_pydict(work(rows))

    return shared.mapInArrow(run, "`set` long, n long, matches long, token long, after long")


def _may_link(a: str, b: str, percent: int, sketch: list[str]) -> Column:
    """Whether two sets' sizes and sketches allow for the similarity."""
    sizes = [F.col(f"{side}.n") for side in (a, b)]
    bins = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in sketch), F.lit(0))
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & ((100 + percent) * bins <= (100 - percent) * (sizes[0] + sizes[1]))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that reach the similarity."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set").alias(side), F.col("n").alias(f"{side}_n"), F.col("tokens").alias(f"{side}_tokens")), side)
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return pairs.where(100 * both >= percent * (F.col("a_n") + F.col("b_n") - both)).select("a", "b")


def _open_lists(lists: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of tokens that sets of different groups have, with each set's
    ``component`` and sketch."""
    grouped = lists.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    ends = grouped.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    rows = grouped.join(ends.where("least < most").select("token"), "token")
    return rows.select("set", "n", "matches", "token", "after", "component").join(sets.select("set", *_SKETCH), "set")


def _met_between_groups(lists: DataFrame, percent: int) -> DataFrame:
    """``(a, b, needed)`` for every token by which two sets of different groups
    meet: they can only have the similarity if they meet ``needed`` times."""
    a, b = lists.alias("a"), lists.alias("b")
    needed = F.least("a.matches", "b.matches")
    met = (F.col("a.token") == F.col("b.token")) & (F.col("a.set") < F.col("b.set")) & (F.col("a.component") != F.col("b.component"))
    # The needed-th token in common has all others in common after it, in both sets.
    early = (100 + percent) * (F.least("a.after", "b.after") + needed) >= percent * (F.col("a.n") + F.col("b.n"))
    joined = a.join(b, met & early & _may_link("a", "b", percent, _SKETCH))
    return joined.select(F.col("a.set").alias("a"), F.col("b.set").alias("b"), needed.alias("needed"))


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between distinct sets (see ``_whole_sets``), enough of
    them to connect all sets that are connected by pairs with the similarity."""
    found = F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("found")
    shared = _met_elsewhere(sets).groupBy("set", "n").agg(found)
    shared = stored(shared.where(F.size("found") >= F.ceil(F.col("n") * percent / 100)), "shared-tokens")
    tokens = shared.select("set", "n", F.col("found.token").alias("tokens"))
    lists = stored(_prefixes(shared, percent).join(sets.select("set", *_folded()), "set"), "token-lists")

    # A few sets of each list, drawn anew for every token, are compared with all others of it.
    member = F.struct("set", "n", *_FOLDED)
    draws = [F.min_by(member, F.xxhash64("set", "token", F.lit(k))).alias(f"head{k}") for k in range(HEADS)]
    first = lists.where(100 * (F.col("after") + 1) >= percent * F.col("n"))
    near = first.select("token", member.alias("a")).join(first.groupBy("token").agg(*draws), "token")
    near = near.select("a", F.explode(F.array_distinct(F.array(*[f"head{k}" for k in range(HEADS)]))).alias("b"))
    near = near.where((F.col("a.set") != F.col("b.set")) & _may_link("a", "b", percent, _FOLDED))
    pairs = near.select(F.least("a.set", "b.set").alias("a"), F.greatest("a.set", "b.set").alias("b")).distinct()
    first_links = stored(_verified(pairs, tokens, percent), "set-links")

    # Then all pairs of different groups that share enough of their prefixes.
    lists = stored(_open_lists(lists.drop(*_FOLDED), connected_components(first_links), sets), "open-lists")
    counted = _met_between_groups(lists, percent).groupBy("a", "b").agg(F.count("*").alias("n"), F.min("needed").alias("needed"))
    return first_links.union(_verified(counted.where("n >= needed").select("a", "b"), tokens, percent))


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """``(<id_col>, n_shingles, component_id)`` for every row of ``docs``.

    Rows are linked if their shingle sets have at least ``min_percent`` of their
    union in common; ``component_id`` is the smallest id reachable over links,
    the row's own included. Null texts and texts without words have no shingles
    and no links. Repeated rows stay. A null id never names a group unless all
    its ids are null.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), utf8(text_col).alias("text"))
    rows = stored(_summaries(texts, shingle_words, min_percent), "shingle-sets")
    one = [F.min(F.struct("id", "hash")).alias("one"), F.first("n").alias("n"), F.first("tokens").alias("tokens")]
    distinct = rows.where("n > 0").groupBy("set").agg(*one)
    least = F.ceil(F.col("n") * min_percent / 100)
    needed = F.greatest(F.lit(1), F.floor((least - F.ceil(least * min_percent / 100)) / 2))
    alike = _met_elsewhere(distinct).groupBy("set", "n").agg(F.count("*").alias("met")).where(F.col("met") >= needed)
    alike = stored(alike.select("set"), "alike-sets").join(distinct.select("set", "one"), "set")
    same = texts["id"].eqNullSafe(F.col("one.id")) & (texts["hash"] == F.col("one.hash"))
    chosen = texts.join(alike, same).dropDuplicates(["set"])
    links = linked_sets(stored(_whole_sets(chosen.select("set", "text"), shingle_words), "whole-sets"), min_percent)

    groups = connected_components(links).withColumnRenamed("node", "set")
    firsts = rows.where("n > 0").groupBy("set").agg(F.min("id").alias("first"))
    firsts = firsts.join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = firsts.select("set", "component").join(smallest, "component").select("set", "component_id")
    result = rows.select("id", "n", F.when(F.col("n") > 0, F.col("set")).alias("set")).join(named, "set", "left")
    return result.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents over the whole ``documents`` table."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
