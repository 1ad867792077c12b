"""Finding secrets with a trigram index and regular expressions, in column expressions only.

Each rule is a regular expression.  From it follows which three-character strings a
match must contain, as a Boolean query.  An inverted index holds, for each of these
trigrams, the documents whose text has it; intersecting postings by the rule's query
leaves the candidates, and only their texts are searched with the expression.  Rules
without mandatory trigrams search every text.

Matches are the leftmost non-overlapping ones of the whole expression; those too
short to be a secret are dropped afterwards.  Positions are code points, ends
exclusive.  A null text has no matches.  Rows that share a key are each searched
whole; a null key is a key like any other.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as expressions

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """``kind`` names the secret; matches whose ``group`` is shorter than ``least`` are dropped.

    ``whole`` rules are redacted before the others, whose matches can lie inside theirs.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    whole: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        least=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # Runs of 24 or more, which is what dropping shorter matches of [0-9a-f]+ leaves.
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: What follows the first line of a private key file: all up to its last line or, where that is missing, the lines
#: of base64.  Line breaks can be written as \n or have become spaces; then only long runs count as lines.
KEY_BODY = (
    r"(?:(?:[\x20\t\r\n>\"',+]|\\[nr])*+(?:Proc-Type|DEK-Info):\x20?[A-Za-z0-9,-]++(?:\r?\n(?=\r?\n))?+)*+"
    r"(?:[A-Za-z0-9+/=\x20\t\r\n\\>\"',]*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?:\r?\n[\x20\t]*+[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n]|$))[\x20\t]*+"
    r"|(?:[\x20\t\r\n>\"',+]|\\[nr])*+[A-Za-z0-9+/=]{40,}+(?:(?:\x20|\\n)[A-Za-z0-9+/]{1,39}+={1,2}+)?+)*+)"
)
#: Formats of public services and of private key files.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----" + KEY_BODY, whole=True),
)


def _strings(nodes: Iterable) -> set[str] | None:
    """Every string that ``nodes`` can match, in lower case; None if there are many or endless."""
    found = {""}
    for kind, value in nodes:
        match str(kind):
            case "LITERAL":
                here = {chr(value).lower()}
            case "IN" if all(str(k) == "LITERAL" for k, _ in value):
                here = {chr(v).lower() for _, v in value}
            case "SUBPATTERN":
                here = _strings(value[-1])
            case "BRANCH":
                each = [_strings(branch) for branch in value[1]]
                here = None if None in each else set().union(*each)
            case "MAX_REPEAT" if value[0] in (0, 1) and value[1] == 1:
                here = _strings(value[2])
                here = here and here | ({""} if value[0] == 0 else set())
            case _:
                here = None
        if here is None or len(found) * len(here) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in here}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a text with a match must contain: for each clause, all trigrams of at least one alternative.

    Trigrams are in lower case, for texts in lower case.  No clause: any text can match.
    """
    clauses: list[list[frozenset[str]]] = []
    run = {""}

    def close() -> None:
        if all(len(s) >= 3 for s in run):
            options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
            clauses.append(sorted((o for o in options if not any(p < o for p in options)), key=sorted))

    for node in expressions.parse(pattern):
        here = _strings([node])
        if here is not None and len(run) * len(here) <= MAX_STRINGS:
            run = {a + b for a in run for b in here}
        else:
            close()
            run = here or {""}
    close()
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str], key: str, text: str) -> DataFrame:
    """The inverted index: one row (trigram number, key) for each of ``trigrams`` that a text contains."""
    lowered = F.lower(F.col(text))
    there = F.array_compact(F.array(*[F.when(F.contains("_lowered", F.lit(t)), i) for i, t in enumerate(trigrams)]))
    return docs.select(F.col(key), lowered.alias("_lowered")).select(key, F.explode(there).alias("trigram"))


def candidates(postings: DataFrame, trigrams: list[str], rules: list[Rule], key: str) -> DataFrame:
    """Keys with the kinds of the rules whose trigram query their postings satisfy."""
    has = {t: F.max(F.col("trigram") == i) for i, t in enumerate(trigrams)}
    held = postings.groupBy(F.col(key).alias("_key")).agg(*[c.alias(f"t{i}") for i, c in enumerate(has.values())])
    place = {t: F.col(f"t{i}") for i, t in enumerate(trigrams)}
    both, either = (lambda a, b: a & b), (lambda a, b: a | b)
    fits = [
        F.when(
            functools.reduce(
                both,
                [
                    functools.reduce(either, [functools.reduce(both, [place[t] for t in sorted(option)]) for option in clause])
                    for clause in trigram_query(rule.pattern)
                ],
            ),
            F.lit(rule.kind),
        )
        for rule in rules
    ]
    return held.select("_key", F.array_compact(F.array(*fits)).alias("_kinds")).where(F.size("_kinds") > 0)


def _value(match: Column, rule: Rule) -> Column:
    return F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches in ``text`` as an array of (start, order, kind, end)."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    steps = F.arrays_zip(gaps.alias("gap"), matches.alias("match"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")

    def step(held: Column, at: Column) -> Column:
        start = held["at"] + at["gap"]
        end = start + F.coalesce(F.length(at["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        good = F.length(_value(at["match"], rule)) >= rule.least
        return F.struct(end.alias("at"), F.when(good, F.concat(held["spans"], F.array(span))).otherwise(held["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.aggregate(steps, start, step)["spans"]).otherwise(none)


def with_candidates(docs: DataFrame, rules: tuple[Rule, ...], key: str, text: str) -> DataFrame:
    """``docs`` with ``_kinds``: the kinds of indexed rules whose expression may match the text."""
    indexed = [r for r in rules if trigram_query(r.pattern)]
    if not indexed:
        return docs.withColumn("_kinds", F.array().cast("array<string>"))
    trigrams = sorted({t for r in indexed for clause in trigram_query(r.pattern) for option in clause for t in option})
    found = candidates(trigram_postings(docs, trigrams, key, text), trigrams, indexed, key)
    return docs.join(found, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Adds ``secrets``, every rule's matches as an array of (start, order, kind, end) by start, then rule."""
    spans = []
    for order, rule in enumerate(rules):
        found = rule_spans(F.col(text), rule, order)
        if trigram_query(rule.pattern):
            found = F.when(F.array_contains("_kinds", rule.kind), found)
        spans.append(F.coalesce(found, F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")))
    return with_candidates(docs, rules, key, text).withColumn("secrets", F.array_sort(F.concat(*spans))).drop("_kinds")


def redact_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with every secret's value in ``text`` replaced by ``[kind]``; everything else stays."""
    found = with_candidates(docs, rules, key, text)
    for rule in sorted(rules, key=lambda rule: not rule.whole):
        body = F.col(text)
        matches = F.regexp_extract_all(body, F.lit(rule.pattern), F.lit(0))

        def hide(match: Column, rule: Rule = rule) -> Column:
            value = _value(match, rule)
            kept = F.substring(match, F.lit(1), F.length(match) - F.length(value))
            return F.when(F.length(value) >= rule.least, F.concat(kept, F.lit(f"[{rule.kind}]"))).otherwise(match)

        parts = F.zip_with(
            F.split(body, rule.pattern, -1), matches, lambda gap, match: F.concat(gap, F.coalesce(hide(match), F.lit("")))
        )
        may = F.regexp_like(body, F.lit(rule.pattern))
        if trigram_query(rule.pattern):
            may = F.array_contains("_kinds", rule.kind) & may
        found = found.withColumn(text, F.when(may, F.array_join(parts, "")).otherwise(body))
    return found.select(*docs.columns)
