"""Remove lines and passages that repeat, exactly or nearly, across a corpus.

Lines are compared in pieces, a sentence or a few short ones each, so a passage
is found wherever it stands in a longer line. Long pieces are near copies if few
letters differ, and none of them in a number or a name.

Pieces within ``t`` edits are found by segment partition: a piece is cut into t +
1 segments, and one within t edits must hold one of them unchanged, near the same
place. Segments are indexed by length, position and hash, with the few substrings
that can match one. Only keys that different pieces share lead to a comparison, by
edit distance.

Pieces are cut and written once. What is shuffled for every piece are hashes.
Broadcast tables of fixed size tell which pieces can be left out of a join; what
they let through needlessly is only more to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyforge.llm.common import read_table, stored

MAX_EDITS = 1
MIN_CHARS = 40  # an edit can turn a shorter piece into another one
LENGTH_STEP = 8
FILTER_ROWS = 1 << 20
_WORD = r"[\p{L}\p{N}]"
_NAMES = r"\p{Lu}[\p{L}\p{M}]*|\p{N}+"
# Up to a sentence's end, if enough stands before and after it. Without one in reach, a piece ends between two words with
# certain letters, so that a passage is cut at the same places wherever it stands in a line.
_PIECE = (
    r"(?s).{%d,300}?(?:[.!?](?:\s+(?=.{%d})|\s*\z)|[。！？]\s*(?:(?=.{%d})|\z))"
    r"|.{%d,300}?[aeiou]\s+(?=[b-df-hj-np-tv-z].{%d})|.{300}(?=.{%d})|.+"
)


def segment_keys(line: Column, length: Column, max_edits: int, least: Column) -> Column:
    """The keys of a line's segments, for lines of ``least`` characters or slightly more.

    Of ``max_edits`` + 1 segments of equal size, one has no edits, and only as
    many before it as there are segments before it. So it is the same number of
    characters from the start in both lines, give or take these edits, or from
    the end, whichever leaves fewer places.
    """
    size, keys = F.floor(least / (max_edits + 1)).cast("int"), []
    for part in range(max_edits + 1):
        behind = max_edits - part
        start = 1 + part * size if part <= behind else length + 1 - (behind + 1) * size
        for moved in range(-min(part, behind), min(part, behind) + 1):
            keys.append(F.xxhash64(least, F.lit(part), F.substr(line, start + moved, size)))
    return F.array(*keys)


def line_keys(line: Column, max_edits: int) -> Column:
    """Keys of which two lines within ``max_edits`` edits share one.

    Lengths are taken together in steps of ``LENGTH_STEP``; a line just above a
    step also has the keys of the lengths below it.
    """
    length = F.length(line)
    own, below = (F.greatest(n - F.pmod(n, F.lit(LENGTH_STEP)), F.lit(max_edits + 1)) for n in (length, length - max_edits))
    none = F.array().cast("array<bigint>")
    return F.concat(segment_keys(line, length, max_edits, own), F.when(below < own, segment_keys(line, length, max_edits, below)).otherwise(none))


def _slot(key: str) -> tuple[Column, Column]:
    return F.col(key).bitwiseAND(FILTER_ROWS - 1), F.shiftrightunsigned(key, 58).cast("int")


def possibly_in(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key``, a hash, isn't in ``wanted``.

    The table that tells is broadcast: 64 bits in each of ``FILTER_ROWS`` rows."""
    word, bit = _slot(key)
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits")
    table = F.broadcast(wanted.select(key).groupBy(word.alias("_word")).agg(bits))
    return rows.join(table, word == F.col("_word")).where(F.getbit("_bits", bit) == 1).drop("_word", "_bits")


def near_pairs(pieces: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``(kept, stays, name, check)`` for every two different pieces within
    ``max_edits`` edits that name the same names and numbers.

    ``pieces`` has ``name`` and ``check``, two hashes of the text ``piece``, and
    its place ``at``. ``kept`` is the name of the earlier piece and ``stays`` its
    first place. Pieces need more characters than edits, at most ``LENGTH_STEP``.
    """
    keyed = pieces.select("name", "check", "at", "piece", F.explode(line_keys(F.col("piece"), max_edits)).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("name").alias("least"), F.max("name").alias("most")).where("least <> most")
    shared = stored(shared.select("key"), "shared-segments")
    met = possibly_in(keyed, "key", shared).join(shared, "key").groupBy("key", "name", "check")
    met = stored(met.agg(F.min("at").alias("at"), F.any_value("piece").alias("piece")), "segment-lists")
    a, b = met.alias("a"), met.alias("b")
    apart = F.abs(F.length("a.piece") - F.length("b.piece")) <= max_edits
    earlier = (F.col("a.key") == F.col("b.key")) & (F.col("a.at") < F.col("b.at")) & (F.col("a.name") != F.col("b.name"))
    same_names = F.regexp_extract_all("a.piece", F.lit(_NAMES), F.lit(0)) == F.regexp_extract_all("b.piece", F.lit(_NAMES), F.lit(0))
    close = F.levenshtein(F.col("a.piece"), F.col("b.piece"), max_edits) >= 0
    pairs = a.join(b, earlier & apart & close & same_names)
    return pairs.select(F.col("a.name").alias("kept"), F.col("a.at").alias("stays"), "b.name", "b.check").distinct()


def near_copies(pieces: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``(name, check, stays)`` for pieces with an earlier near copy that stays.

    A piece stays if no near copy is earlier, so what goes is always within the
    limit of something that stays, and steps of few edits don't add up.
    """
    pairs = stored(near_pairs(pieces, max_edits), "near-copies")
    followers = pairs.select(F.col("name").alias("kept")).distinct()
    return pairs.join(followers, "kept", "left_anti").groupBy("name", "check").agg(F.min("stays").alias("stays"))


def pieces(line: Column, min_chars: int = MIN_CHARS) -> Column:
    """``line`` cut at ends of sentences; no piece is shorter than ``min_chars``, unless the line is."""
    return F.regexp_extract_all(line, F.lit(_PIECE % ((max(min_chars, 1),) * 6)), F.lit(0))


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts, and ``n_lines_dropped``.

    Of equal pieces of lines the first stays, by document id and place; the others
    go, also within one document. Pieces of at least ``min_chars`` characters go
    too if they are near copies of an earlier one that stays (see
    ``near_copies``). Lines of which no word is left go as a whole. Lines without
    a letter or digit, such as rules, stay. Rows with the same id and text share
    their outcome. Every row stays, with an empty text if all its lines went; a
    null text stays null. An earlier ``n_lines_dropped`` is replaced; other
    columns of ``docs`` can have any names.
    """
    docs = docs.drop("n_lines_dropped")
    others = {c: f"c{n}" for n, c in enumerate(docs.columns) if c != text_col}
    rows = docs.select(*[F.col(c).alias(alias) for c, alias in others.items()], F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    found = (
        rows.select("id", "hash", F.posexplode(F.split("text", "\n", -1)).alias("no", "line"))
        .select("id", "hash", "no", F.posexplode(pieces(F.col("line"), min_chars)).alias("part", "piece"))
        .where(F.col("piece").rlike(_WORD))
        .withColumn("piece", F.rtrim("piece"))
    )
    cut = stored(found, "pieces", "zstd").select(
        F.xxhash64("piece").alias("name"),
        F.xxhash64(F.lit("check"), "piece").alias("check"),
        F.struct("id", "hash", "no", "part").alias("at"),
        "piece",
    )
    near = near_copies(cut.where(F.length("piece") >= max(min_chars, max_edits + 1)), max_edits)
    near = stored(near, "pieces-near-others")
    several = cut.groupBy("name").count().where("count > 1")
    names = several.select("name").union(near.select("name"))
    places = stored(possibly_in(cut.select("name", "check", "at"), "name", names), "repeated-pieces")
    copies = places.groupBy("name", "check").agg(F.min("at").alias("stays"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = copies.union(near).groupBy("name", "check").agg(F.min("stays").alias("stays"))
    dropped = (
        places.join(stored(first, "first-places"), ["name", "check"])  # stored, so that a very common line is split in the join
        .where("at <> stays")
        .groupBy("at.id", "at.hash", "at.no")
        .agg(F.collect_set("at.part").alias("parts"))
        .groupBy("id", "hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("no", "parts"))).alias("gone"))
        .select(F.col("id").alias("of"), F.col("hash").alias("of_hash"), "gone")
    )

    def rest(line: Column, no: Column) -> Column:
        """The line as it stays, or no line."""
        left = F.filter(pieces(line, min_chars), lambda _, part: ~F.array_contains(F.col("gone")[no], part))
        shortened = F.filter(F.array(F.rtrim(F.array_join(left, ""))), lambda text: text.rlike(_WORD))
        return F.when(F.col("gone")[no].isNull(), F.array(line)).otherwise(shortened)

    all_lines = F.split("text", "\n", -1)
    kept = F.when(F.col("gone").isNotNull(), F.flatten(F.transform(all_lines, rest)))
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("of_hash"))
    joined = rows.join(dropped, same, "left").withColumn("kept", kept)
    result = {c: F.col(alias) for c, alias in others.items()}
    result[text_col] = F.coalesce(F.array_join("kept", "\n"), F.col("text"))
    n_dropped = F.coalesce(F.array_size(all_lines) - F.array_size("kept"), F.lit(0)).cast("long")
    return joined.select(*[result[c].alias(c) for c in docs.columns], n_dropped.alias("n_lines_dropped"))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
