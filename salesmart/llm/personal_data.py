"""Personal data found by weak supervision.

Patterns propose spans. Three labelers vote on each: the kind's format rule, a
gazetteer (domain endings, card and dialling prefixes, reserved networks) and
the words before the span. Expectation-maximisation over the counts of vote
combinations estimates how reliable each labeler is and how likely each
combination is personal data. A logistic classifier of span features, trained on
those probabilities, decides about spans that no format rule settles.

Spans that meet a format rule are always reported. Everything that touches text
is a built-in Spark function; only counts of vote combinations, at most a few
hundred rows, reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import stored, whole_text

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
# Possessive repeats and the look-behinds match what the plain forms would, in
# time linear in the text; \G lets a match begin right after the last one.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Spellings that no format rule covers: addresses written out, national numbers.
LOOSE = {
    "email": rf"(?<!{LOCAL}){LOCAL}++(?: at | ?[\[(]at[\])] ?)[A-Za-z0-9-]++(?:(?: dot | ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])(?<!\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
GAZETTEER = {
    "email": r"(?i)[. )\]](?:com|org|net|edu|gov|info|io|co|uk|de|fr|es|it|nl|eu|us|ca|au)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|2[2-5][0-9]\.)",
    "card": r"^[3-6]",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
}
CUES = {
    "email": r"(?i)mail|contact|write|reach",
    "ip": r"(?i)\bip\b|address|host|server|login",
    "card": r"(?i)card|visa|master|credit|payment",
    "phone": r"(?i)phone|tel|call|mobile|fax|cell",
}
CUE_CHARS = 30
#: Spans of a text are gathered in blocks of this many.
BLOCK = 256
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
YES, NO, SILENT = 1, 0, 2


def luhn(digits: Column) -> Column:
    """Whether a text of digits passes the card checksum."""
    def part(i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(F.transform(places, part), F.lit(0), lambda a, x: a + x) % 10 == 0


def meets_rule(kind: str, found: Column) -> Column:
    """The kind's format rule beyond its pattern."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def in_blocks(items: Column) -> Column:
    """An array as an array of arrays, each short enough to be copied often."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BLOCK))
    return F.transform(starts, lambda i: F.slice(items, i + 1, BLOCK))


def spans(text: Column, pattern: str) -> Column:
    """Matches as ``array<struct<start, end, found, before>>``, places in code points
    and ``before`` the characters up to the match. What lies between matches gives
    their places, so that none is looked up from the beginning of the text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.when(F.size(found) > 0, F.split(text, pattern, -1)).otherwise(F.array(F.lit("")))
    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda b, m: F.struct(b.alias("gap"), m.alias("found")))
    kind = "struct<start:int,end:int,found:string,before:string>"
    state = lambda at, tail, out: F.struct(at.alias("at"), tail.alias("tail"), out.alias("out"))

    def add(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["gap"])
        end = begin + F.length(x["found"])
        before = F.right(F.concat(acc["tail"], x["gap"]), F.lit(CUE_CHARS))
        span = F.struct(begin.alias("start"), end.alias("end"), x["found"].alias("found"), before.alias("before"))
        return state(end, F.right(F.concat(before, x["found"]), F.lit(CUE_CHARS)), F.array_append(acc["out"], span))

    def add_block(acc: Column, block: Column) -> Column:
        # An appended array is copied whole, so spans gather by block first.
        done = F.aggregate(block, state(acc["at"], acc["tail"], F.array().cast(f"array<{kind}>")), add)
        return F.transform(F.array(done), lambda d: state(d["at"], d["tail"], F.array_append(acc["out"], d["out"])))[0]

    start = state(F.lit(0), F.lit(""), F.array().cast(f"array<array<{kind}>>"))
    # Arrays of one bind what a lambda uses many times, so that it is worked out once.
    blocks = F.transform(F.array(pairs), in_blocks)[0]
    return F.flatten(F.aggregate(blocks, start, add_block)["out"])


def apart_from(candidates: Column, others: Column) -> Column:
    """The spans of ``candidates`` that overlap none of ``others``. Blocks of others
    that end before a span or begin after it are passed over whole."""
    def reach(block: Column) -> Column:
        low, high = F.array_min(F.transform(block, lambda b: b["start"])), F.array_max(F.transform(block, lambda b: b["end"]))
        return F.struct(low.alias("start"), high.alias("end"), block.alias("spans"))

    meet = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    taken = lambda blocks, s: F.exists(blocks, lambda b: F.coalesce(meet(b, s), F.lit(False)) & F.exists(b["spans"], lambda o: meet(o, s)))
    bound = F.array(F.transform(in_blocks(others), reach))
    return F.transform(bound, lambda blocks: F.filter(candidates, lambda s: ~taken(blocks, s)))[0]


def _judged(text: Column, kind: str, pattern: str, loose: bool) -> Column:
    """Spans with the labelers' votes and the classifier's features."""
    def judge(s: Column) -> Column:
        found, before = s["found"], s["before"]
        rule = F.lit(SILENT) if loose else F.when(meets_rule(kind, found), YES).otherwise(NO)
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), rule.alias("rule"),
            F.when(found.rlike(GAZETTEER[kind]), YES).otherwise(NO).alias("gazetteer"),
            F.when(before.rlike(CUES[kind]), YES).otherwise(SILENT).alias("context"),
            F.least(F.length(found) / 8, F.lit(4)).cast("int").alias("size"),
        )

    return F.transform(spans(text, pattern), judge)


def reliabilities(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability of each vote combination being true, by expectation-
    maximisation with one confusion table per labeler. Majorities start it."""
    yes, no = (votes == YES).sum(1), (votes == NO).sum(1)
    p = (yes + 0.5) / (yes + no + 1)
    for _ in range(steps):
        logit = np.full(len(p), np.log((p @ counts + 1) / ((1 - p) @ counts + 1)))
        for labeler in votes.T:
            for vote in (YES, NO):  # silence is no evidence
                at = labeler == vote
                spoke = labeler != SILENT
                true = (counts[at] @ p[at] + 1) / (counts[spoke] @ p[spoke] + 2)
                false = (counts[at] @ (1 - p[at]) + 1) / (counts[spoke] @ (1 - p[spoke]) + 2)
                logit[at] += np.log(true / false)
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return p


def train_classifier(cells: np.ndarray, p: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression of soft labels on one-hot features; returns its
    probability for every cell."""
    columns = [np.ones(len(cells))] + [(c == v).astype(float) for c in cells.T for v in np.unique(c)]
    x, w = np.stack(columns, axis=1), np.zeros(len(columns))
    share = counts / counts.sum()
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (share * q * (1 - q))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (share * (p - q)) - 1e-3 * w)
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


FEATURES = ["kind", "gazetteer", "context", "size"]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, the spans that meet a format rule; ``base_sha256``, the digest of
    those spans; ``spans``, these and the ones the classifier adds, as
    ``kind:start:end`` by kind and start; and ``n_added``.

    A null or empty text has no spans. Added spans never overlap others. Repeated
    rows are reported each. Other columns are ignored."""
    text = F.col("text")
    has_digit, has_at = text.rlike("[0-9]"), F.contains(text, F.lit("@"))
    none = F.array().cast("array<struct<kind:int,start:int,end:int,rule:int,gazetteer:int,context:int,size:int>>")
    strict = [F.when(has_at if k == "email" else has_digit, _judged(text, k, PATTERNS[k], False)).otherwise(none) for k in KINDS]
    loose = [F.when(has_digit if k == "phone" else F.lit(True), _judged(text, k, p, True)).otherwise(none) for k, p in LOOSE.items()]
    found = stored(docs.select("doc_id", whole_text().alias("text")).select("doc_id", F.concat(*strict, *loose).alias("all")), "personal-data")

    votes = ["rule", "gazetteer", "context"]
    keys = list(dict.fromkeys([*votes, *FEATURES]))
    cells = found.select(F.inline("all")).groupBy(*keys).agg(F.count("*").alias("n")).orderBy(*keys).toPandas()
    accepted = []
    if len(cells):
        counts = cells["n"].to_numpy(float)
        p = np.zeros(len(cells))
        for kind in cells["kind"].unique():
            own = (cells["kind"] == kind).to_numpy()
            p[own] = reliabilities(cells.loc[own, votes].to_numpy(), counts[own])
        chance = train_classifier(cells[FEATURES].to_numpy(), p, counts)
        accepted = sorted({tuple(map(int, r)) for r in cells.loc[chance >= 0.5, FEATURES].itertuples(index=False)})

    base = F.filter("all", lambda s: s["rule"] == YES)
    code = lambda s: s["kind"] * 1000 + s["gazetteer"] * 100 + s["context"] * 10 + s["size"]
    codes = [k * 1000 + g * 100 + c * 10 + n for k, g, c, n in accepted] or [-1]
    added = apart_from(F.filter("all", lambda s: (s["rule"] == SILENT) & code(s).isin(codes)), F.col("base"))
    name = lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), name), ",")
    of_kind = lambda i: F.filter("base", lambda s: s["kind"] == i)
    count = [F.size(of_kind(i)).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    both = found.withColumn("base", base).withColumn("added", added)
    return both.select(
        "doc_id", *count, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.concat("base", "added")).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )
