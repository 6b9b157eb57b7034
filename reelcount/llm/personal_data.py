"""Personal data in texts: fixed patterns, and weak supervision for the rest.

Emails, IP addresses, payment cards and phone numbers are found by pattern and
checked (parts of an address, checksum, number of digits).  Keys, tokens and
account numbers have no such certain form.  For these, candidate strings are
voted on by several labelers: their shape, a gazetteer of cue words before
them, the punctuation around them, their mix of characters and a checksum.
Expectation-maximisation estimates from the votes alone how reliable each
labeler is, and with that how likely each candidate is personal.  These
probabilities train a naive Bayes classifier on the candidates' features,
which decides.

Everything runs as DataFrame expressions.  The driver only sees counts per
combination of votes and features, of which there are at most a few hundred.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcount.llm.tables import stored

#: The leftmost matches of the plain patterns, with starts and repetitions
#: pinned so that long runs of letters or digits are read only once.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE_KINDS = ("email", "ip", "card", "phone")

SECRET = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+"
NUMBER = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
#: Words that announce a secret or an account number.
CUES = ("token", "secret", "key", "apikey", "password", "passwd", "pwd", "auth", "bearer",
        "credential", "card", "visa", "mastercard", "account", "iban", "konto", "karte", "compte",
        "carte", "cuenta", "tarjeta", "ssn", "passport")
LABELERS = ("shape", "cue", "around", "mix", "checksum")
SPAN = "array<struct<kind:string,start:int,end:int>>"
#: How many matches of a text are handled together.
BLOCK = 256


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _running(items: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state before each item, where ``step`` leads from a state and an item to the next.

    States are gathered in blocks, since every addition to an array copies it.
    """
    def block(done: Column, k: Column, values: Column) -> Column:
        last = F.element_at(F.element_at(done, -1), -1)
        return F.concat(done, F.array(F.aggregate(
            F.slice(values, k * BLOCK + 1, BLOCK), F.array(last),
            lambda states, item: F.concat(states, F.array(step(F.element_at(states, -1), item))))))

    return _bound(items, lambda values: F.flatten(F.transform(
        F.aggregate(F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")),
                    F.array(F.array(zero)), lambda done, k: block(done, k, values)),
        lambda states: F.slice(states, 1, F.size(states) - 1))))


def _found(text: Column, pattern: str, width: int = 24) -> Column:
    """All matches with start, end (code points), and some text before and after."""
    def match(m: Column, piece: Column, after: Column, at: Column) -> Column:
        start = at + F.length(piece)
        return F.struct(start.alias("start"), (start + F.length(m)).alias("end"), m.alias("text"),
                        F.right(piece, F.lit(width)).alias("before"),
                        F.left(after, F.lit(2)).alias("after"))

    def placed(pieces: Column, matches: Column) -> Column:
        lengths = F.transform(matches, lambda m, k: F.length(pieces[k]) + F.length(m))
        return _bound(_running(lengths, F.lit(0), lambda at, length: at + length), lambda at:
                      F.transform(matches, lambda m, k: match(m, pieces[k], pieces[k + 1], at[k])))

    return _bound(F.split(text, pattern, -1), lambda pieces: _bound(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda matches: placed(pieces, matches)))


def _apart(spans: Column, others: Column) -> Column:
    """The spans, in their order, that overlap none of the others."""
    def span(s: Column, k: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), k.alias("k"))

    def clear(both: Column) -> Column:
        reach = _running(both, F.lit(0), lambda end, s: F.when(
            s["k"] < 0, F.greatest(end, s["end"])).otherwise(end))
        follows = F.reverse(_running(F.reverse(both), F.lit(2**31 - 1), lambda start, s: F.when(
            s["k"] < 0, s["start"]).otherwise(start)))
        return _bound(reach, lambda ends: _bound(follows, lambda starts: F.filter(
            F.transform(both, lambda s, i: F.when(
                (s["k"] >= 0) & (ends[i] <= s["start"]) & (starts[i] >= s["end"]), s["k"])),
            lambda k: k.isNotNull())))

    both = F.array_sort(F.concat(F.transform(spans, span),
                                 F.transform(others, lambda s: span(s, F.lit(-1)))))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(
        F.transform(F.array_sort(_bound(both, clear)), lambda k: spans[k]))


def _luhn(text: Column) -> Column:
    """Whether the digits of the text pass the checksum of payment cards."""
    digits = F.split(F.reverse(F.regexp_replace(text, r"[^0-9]", "")), "")
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                         .otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)
                                    .cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _digits(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[^0-9]", ""))


def _small_parts(text: Column) -> Column:
    """Whether all numbers of a dotted address are at most 255."""
    return F.forall(F.split(text, r"\."), lambda p: F.coalesce(
        F.regexp_replace(p, "^0+", "").rlike(r"^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"),
        F.lit(False)))


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                 m["end"].alias("end"))).cast(SPAN)


def _votes(kind: str, match: Column) -> list[Column]:
    """1 for personal, -1 against, 0 without an opinion; one vote per labeler."""
    text, before, after = match["text"], match["before"], match["after"]

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    cue = before.rlike(r"(?i)(?:" + "|".join(CUES) + r")[^A-Za-z0-9]{0,6}$")
    quoted = before.rlike(r"[=:\"'`]\s*$")
    linked = before.rlike(r"[/.]$") | after.rlike(r"^[/.][A-Za-z0-9]")
    never = F.lit(False)
    if kind == "secret":
        shape = vote(text.rlike(r"^(?:[0-9a-f]{32,}|[A-Za-z]{2,6}[_-][A-Za-z0-9_-]{16,})$"),
                     text.rlike(r"^[A-Za-z]+(?:[_-][A-Za-z]+)*$"))
        changes = F.length(F.regexp_replace(text, r"[0-9]+|[^0-9]+", "x"))
        return [shape, vote(cue, never), vote(quoted, linked), vote(changes >= 6, changes <= 2),
                F.lit(0)]
    return [vote(_digits(text).isin(15, 16), _digits(text).isin(12, 13, 14)), vote(cue, never),
            vote(quoted, linked), vote(text.rlike(r"^[0-9]{4}[ -]?[0-9]{4}"), text.rlike(r"^0{4}")),
            vote(_luhn(text), ~_luhn(text))]


def _candidates(found: Column, kind: str) -> Column:
    """Spans with the key of their votes and the key of their features."""
    def one(match: Column) -> Column:
        text = match["text"]
        features = F.concat_ws(
            "|", F.lit(kind), F.least(F.floor(F.length(text) / 8), F.lit(9)).cast("string"),
            F.when(text.rlike("[a-z]"), "a").otherwise(""),
            F.when(text.rlike("[A-Z]"), "A").otherwise(""), F.when(text.rlike("[0-9]"), "0")
            .otherwise(""), F.regexp_replace(F.regexp_replace(F.right(match["before"], F.lit(1)),
                                                              r"[\p{L}]", "a"), r"[^a=:\"'/ ]", "."))
        return F.struct(F.lit(kind).alias("kind"), match["start"].alias("start"),
                        match["end"].alias("end"),
                        F.concat_ws(",", *[v.cast("string") for v in _votes(kind, match)])
                        .alias("votes"), features.alias("features"))
    return F.transform(found, one)


def reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 50
                  ) -> tuple[dict[tuple[int, ...], float], list[dict[int, tuple[float, float]]]]:
    """Expectation-maximisation over vote combinations.

    Returns each combination's probability of being personal, and for every
    labeler how probable each of its votes is for personal and other strings.
    """
    belief = {v: 1 / (1 + math.exp(-2.0 * sum(v))) for v in counts}
    rates: list[dict[int, tuple[float, float]]] = []
    for _ in range(rounds):
        yes = sum(n * belief[v] for v, n in counts.items())
        no = sum(n * (1 - belief[v]) for v, n in counts.items())
        rates = []
        for k in range(len(LABELERS)):
            # One imagined vote each way keeps the labelers' meaning when data are few.
            seen = {x: [1.0 + (x > 0), 1.0 + (x < 0)] for x in (-1, 0, 1)}
            for v, n in counts.items():
                seen[v[k]][0] += n * belief[v]
                seen[v[k]][1] += n * (1 - belief[v])
            rates.append({x: (a / (yes + 4), b / (no + 4)) for x, (a, b) in seen.items()})
        odds = math.log((yes + 1) / (no + 1))
        belief = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, odds + sum(
            math.log(rates[k][x][0] / rates[k][x][1]) for k, x in enumerate(v)))))) for v in counts}
    return belief, rates


def classify_features(rows: list[tuple[str, float, int]]) -> dict[str, float]:
    """Naive Bayes probability of every feature key, learnt from (key, belief, count)."""
    total, seen = [1.0, 1.0], {}
    for key, belief, n in rows:
        total[0] += n * belief
        total[1] += n * (1 - belief)
        for k, value in enumerate(key.split("|")):
            one = seen.setdefault((k, value), [0.5, 0.5])
            one[0] += n * belief
            one[1] += n * (1 - belief)
    out = {}
    for key, _, _ in rows:
        odds = math.log(total[0] / total[1]) + sum(
            math.log(seen[k, v][0] / total[0]) - math.log(seen[k, v][1] / total[1])
            for k, v in enumerate(key.split("|")))
        out[key] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return out


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   least: float = 0.5) -> DataFrame:
    """Spans of personal data per document.

    Returns ``id_col``, ``base`` (spans found by pattern: email, ip, card,
    phone, in this order and then by start) and ``added`` (spans of kind
    secret and number that the trained classifier accepts with probability
    ``least``; none overlaps a base span).  A span is ``(kind, start, end)`` in
    code points, end exclusive.  NULL texts are empty and have no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array()

    def found(pattern: str, sign: Column) -> Column:
        matches = _found(F.col("text"), pattern)
        kind = "array<struct<start:int,end:int,text:string,before:string,after:string>>"
        return F.when(sign, matches).otherwise(none.cast(kind))

    digit = F.col("_digit")
    matched = docs.select(F.col(id_col).alias("_id"), text.alias("text")).withColumn(
        "_digit", F.col("text").rlike("[0-9]")).select(
        "_id", found(EMAIL, F.contains("text", F.lit("@"))).alias("email"),
        found(IP, digit & F.col("text").rlike(r"[0-9]\.[0-9]")).alias("ip"),
        found(PHONE, digit & F.contains("text", F.lit("+"))).alias("phone"),
        found(NUMBER, digit).alias("number"), found(SECRET, digit).alias("secret"))
    card = F.filter("number", lambda m: _digits(m["text"]).between(16, 19) & _luhn(m["text"]))
    base = F.concat(
        _spans(F.col("email"), "email"), _spans(F.filter("ip", lambda m: _small_parts(m["text"])), "ip"),
        _spans(card, "card"),
        _spans(F.filter("phone", lambda m: _digits(m["text"]).between(8, 15)), "phone"))
    secret = F.filter("secret", lambda m: m["text"].rlike("[0-9]") & m["text"].rlike("[A-Za-z]"))
    rows = matched.select("_id", base.alias("base"), F.concat(
        _candidates(secret, "secret"), _candidates(F.col("number"), "number")).alias("_open"))
    rows = stored(rows.select("_id", "base", _apart(F.col("_open"), F.col("base")).alias("_open")),
                  "spans")

    counted = (rows.select(F.explode("_open").alias("c")).groupBy("c.votes", "c.features").count()
               .collect())
    votes: dict[tuple[int, ...], int] = {}
    for r in counted:
        key = tuple(map(int, r["votes"].split(",")))
        votes[key] = votes.get(key, 0) + r["count"]
    belief, _ = reliabilities(votes)
    scores = classify_features([(r["features"], belief[tuple(map(int, r["votes"].split(",")))],
                                 r["count"]) for r in counted])
    accepted = sorted(key for key, p in scores.items() if p >= least)
    chosen = F.filter("_open", lambda c: c["features"].isin(accepted) if accepted else F.lit(False))
    added = F.transform(chosen, lambda c: F.struct(
        c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return rows.select(F.col("_id").alias(id_col), "base", added.cast(SPAN).alias("added"))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, as in ``<EMAIL>``.

    Of overlapping spans the one that starts first is replaced, and what
    others add beyond it goes too.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"),
                                                                s["end"].alias("end"),
                                                                s["kind"].alias("kind"))))

    def piece(s: Column, at: Column) -> Column:
        mark = F.when(s["start"] >= at, F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        return F.struct(at.alias("start"), F.greatest(at, s["start"]).alias("end"),
                        F.coalesce(mark, F.lit("")).alias("mark"))

    def cut(part: Column, start: Column, end: Column) -> Column:
        return F.substring(part, start + 1, end - start)

    def joined(pieces: Column) -> Column:
        # Finding a place in a text means reading up to it, so pieces are cut from a part of it.
        first = pieces[0]["start"]
        return _bound(cut(text, first, F.element_at(pieces, -1)["end"]), lambda part: F.array_join(
            F.transform(pieces, lambda p: F.concat(
                cut(part, p["start"] - first, p["end"] - first), p["mark"])), ""))

    def replaced(spans: Column, at: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / BLOCK).cast("int"))
        rest = cut(text, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text))
        return _bound(F.transform(spans, lambda s, k: piece(s, at[k])), lambda pieces: F.concat(
            F.array_join(F.transform(blocks, lambda k: _bound(
                F.slice(pieces, k * BLOCK + 1, BLOCK), joined)), ""), rest))

    return F.when(F.size(spans) == 0, text).otherwise(_bound(ordered, lambda spans: _bound(
        _running(spans, F.lit(0), lambda at, s: F.greatest(at, s["end"])),
        lambda at: replaced(spans, at))))
