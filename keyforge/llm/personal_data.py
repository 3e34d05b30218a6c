"""Personal data and credentials in texts, with labelers that are weighed against each other.

Four kinds have exact rules: e-mail and IP addresses, payment cards and
international phone numbers. Credentials have none, so several weak labelers
vote on every long token with digits: a shape expression, a gazetteer of words
that introduce credentials, and the context. Expectation-maximisation estimates
from all votes how reliable each labeler is, and the resulting soft labels train
a logistic classifier over the votes and the token's surface. Everything that
touches texts is a column expression; only counts of vote patterns, at most
``2 ** 7``, reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyforge.llm.common import read_table, stored

KINDS = ("email", "ip", "card", "phone", "secret")

# Start conditions keep the search linear in runs that don't match; what matches is the same without them.
_EMAIL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_EMAIL_CHAR})){_EMAIL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_TOKEN = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+"

_INTRODUCTIONS = "password|passwd|pwd|secret|token|api[ _-]?key|access[ _-]?key|auth|bearer|credential"
#: Labelers, then features of the token itself; each is true or false for a candidate.
_VOTES = {
    "shape": lambda c: c["token"].rlike("^(?:[A-Z]{4}[0-9A-Z]{16}|[0-9a-f]{16,}|(?:sk|pk|gh[a-z])[_-][0-9A-Za-z_-]{16,})$"),
    "gazetteer": lambda c: F.lower(c["before"]).rlike(_INTRODUCTIONS),
    "context": lambda c: c["before"].rlike("[=:]\\s*[\"']?$"),
    "mixture": lambda c: F.length(F.regexp_replace(c["token"], "[^0-9]", "")) * 8 >= F.length(c["token"]),
}
_SURFACE = {
    "one_case": lambda c: (F.upper(c["token"]) == c["token"]) | (F.lower(c["token"]) == c["token"]),
    "plain": lambda c: ~c["token"].rlike("[_/+-]"),
    "long": lambda c: F.length(c["token"]) >= 20,
}


def find_all(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, token, before>>`` of the leftmost matches that
    don't overlap, in code points from 0, with up to 24 characters before each."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda gap, m: F.struct(gap.alias("gap"), m.alias("token")))
    kind = "struct<at:int,found:array<struct<start:int,end:int,token:string,before:string>>>"

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["gap"])
        end = start + F.length(pair["token"])
        match = F.struct(start.alias("start"), end.alias("end"), pair["token"].alias("token"), F.right(pair["gap"], F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(match)).alias("found")).cast(kind)

    nothing = F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(kind)
    found = F.aggregate(pairs, nothing, add, lambda whole: whole["found"])
    return F.when(text.rlike(pattern), found).otherwise(nothing["found"])


def _digits(token: Column) -> Column:
    return F.regexp_replace(token, "[^0-9]", "")


def _passes_luhn(token: Column) -> Column:
    def add(total: Column, digit: Column) -> Column:
        return total + digit

    def value(char: Column, place: Column) -> Column:
        digit = char.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.transform(F.split(F.reverse(_digits(token)), ""), value), F.lit(0), add) % 10 == 0


def _rules(text: Column) -> dict[str, Column]:
    """The matches of each kind with an exact rule."""
    return {
        "email": F.when(F.contains(text, F.lit("@")), find_all(text, _EMAIL)),
        "ip": F.filter(find_all(text, _IP), lambda m: F.forall(F.split(m["token"], r"\."), _at_most_255)),
        "card": F.filter(find_all(text, _CARD), lambda m: _passes_luhn(m["token"])),
        "phone": F.when(
            F.contains(text, F.lit("+")),
            F.filter(find_all(text, _PHONE), lambda m: F.length(_digits(m["token"])).between(9, 15)),
        ),
    }


def _at_most_255(part: Column) -> Column:
    return part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each vote pattern marks a credential, by expectation-maximisation.

    Labelers are taken as independent given the truth; the first guess is the
    share of labelers in favour.
    """
    likely = votes.mean(axis=1)
    for _ in range(rounds):
        yes, no = likely * counts, (1 - likely) * counts
        right = (yes @ votes + 1) / (yes.sum() + 2)
        wrong = (no @ votes + 1) / (no.sum() + 2)
        odds = np.log((yes.sum() + 1) / (no.sum() + 1))
        odds = odds + votes @ np.log(right / wrong) + (1 - votes) @ np.log((1 - right) / (1 - wrong))
        likely = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return likely


def train_classifier(features: np.ndarray, likely: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic classifier for the soft labels, the constant last."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(steps):
        error = 1 / (1 + np.exp(-x @ weights)) - likely
        weights -= 2.0 * (x.T @ (error * share) + 0.001 * weights)
    return weights


def find_personal_data(docs: DataFrame, id_cols: list[str], text_col: str = "text") -> DataFrame:
    """``id_cols`` and ``spans`` for every row of ``docs``.

    ``spans`` is an array of ``(start, kind_no, end, kind)``, sorted, in code
    points with the end exclusive; kinds are those of ``KINDS``. Kinds may
    overlap each other. A null text has no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [f"_{kind}" for kind in KINDS]
    found = dict(zip(names, [*_rules(text).values(), find_all(text, _TOKEN)]))
    some = text.rlike("[0-9@]")
    matches = stored(docs.select(*id_cols, *[F.when(some, c).alias(n) for n, c in found.items()]), "personal-data")
    secret = _secret_rule(matches.select(F.explode("_secret").alias("c")))
    spans = []
    for number, name in enumerate(names):
        column = F.filter(name, secret) if name == "_secret" else F.col(name)
        spans.append(_numbered(column, number))
    return matches.select(*id_cols, F.array_sort(F.concat(*spans)).alias("spans"))


def _numbered(matches: Column, number: int) -> Column:
    def span(m: Column) -> Column:
        return F.struct(
            m["start"].alias("start"), F.lit(number).alias("kind_no"), m["end"].alias("end"), F.lit(KINDS[number]).alias("kind")
        )

    return F.coalesce(F.transform(matches, span), F.array().cast("array<struct<start:int,kind_no:int,end:int,kind:string>>"))


def _secret_rule(candidates: DataFrame):
    """The trained classifier as a condition on a candidate."""
    rules = {**_VOTES, **_SURFACE}
    patterns = candidates.select(*[rule(F.col("c")).alias(name) for name, rule in rules.items()])
    rows = patterns.groupBy(*rules).count().collect()
    if not rows:
        return lambda c: F.lit(False)
    table = np.array([tuple(r) for r in rows], float)
    features, counts = table[:, :-1], table[:, -1]
    weights = train_classifier(features, reliabilities(features[:, : len(_VOTES)], counts), counts)

    def is_secret(c: Column) -> Column:
        total = F.lit(float(weights[-1]))
        for weight, rule in zip(weights, rules.values()):
            total = total + F.when(rule(c), float(weight)).otherwise(0.0)
        return total > 0

    return is_secret


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data for every row of ``documents``."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"), ["doc_id"])
    base = F.filter("spans", lambda s: s["kind"] != "secret")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in KINDS[:4]]
    counts = [(F.size("spans") - n).cast("long").alias(f"n_{k}") for k, n in zip(KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
