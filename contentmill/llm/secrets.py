"""Find passwords, tokens and keys left in texts, through an inverted index of trigrams.

Every rule is a regular expression. From its literal parts follows which trigrams a matching text must hold:
a Boolean query of them. Postings say which texts hold which of these trigrams. Intersecting them leaves few
candidates, and only those are searched with the expression. Rules without such trigrams search all texts.
Everything but the derivation of the queries is a DataFrame or SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser as parser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentmill.llm.components import stored
from contentmill.llm.matches import matches


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, in the syntax that Java and Python share, and a SQL check of a
    match m (m.value is its text)."""

    kind: str
    pattern: str
    check: str = "true"


_KEY_WORDS = "(?:password|passwd|secret|token|api_?key)"
_ASSIGNED = rf"(?i){_KEY_WORDS}[\"\x27]?\x20*[:=]\x20*[\"\x27]?"
#: In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", _ASSIGNED + "[A-Za-z0-9+/_.=-]+", rf"char_length(regexp_replace(m.value, r'^{_ASSIGNED}', '')) >= 6"),
    Rule("access", "AKIA[A-Z0-9]+", "char_length(m.value) >= 20"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("github", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", "xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", "[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}[.]eyJ[A-Za-z0-9_-]{8,}[.][A-Za-z0-9_-]{8,}"),
    Rule("private_key", "-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
)
#: Strings that one part of a pattern may stand for, before it counts as unknown text.
ALTERNATIVES = 24
_SPANS = "array<struct<start: int, rule: int, end: int>>"


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """Trigrams that a text matching the pattern holds once it is in lower case.

    One set of each list entry must be there in full. An empty list says nothing about the text.
    """
    clauses, known = [], {""}

    def close() -> None:
        """Known strings end here: they become a clause if each has a trigram."""
        nonlocal known
        if all(len(s) > 2 for s in known):
            clauses.append({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in known})
        known = {""}

    def strings(items) -> set[str] | None:
        """All strings that some parts of the pattern stand for, or None if they are too many."""
        out = {""}
        for op, value in items:
            one = choices(str(op), value)
            if one is None or len(out) * len(one) > ALTERNATIVES:
                return None
            out = {a + b for a, b in product(out, one)}
        return out

    def choices(op: str, value) -> set[str] | None:
        match op:
            case "LITERAL":
                return {chr(value).lower()}
            case "IN":
                each = [range(v, v + 1) if str(o) == "LITERAL" else range(v[0], v[1] + 1) if str(o) == "RANGE" else None for o, v in value]
                return None if None in each or sum(map(len, each)) > ALTERNATIVES else {chr(c).lower() for r in each for c in r}
            case "SUBPATTERN":
                return strings(value[3])
            case "BRANCH":
                each = [strings(b) for b in value[1]]
                return None if None in each else set().union(*each)
            case "MAX_REPEAT" if value[1] <= 3:
                once = strings(value[2])
                return once and {"".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
        return None

    for op, value in parser.parse(pattern):
        one = choices(str(op), value)
        if one is None or len(known) * len(one) > ALTERNATIVES:
            close()
        if one and len(one) <= ALTERNATIVES:
            known = {a + b for a, b in product(known, one)}
    close()
    return clauses


def trigram_postings(rows: DataFrame, trigrams: list[str]) -> DataFrame:
    """trigram and row of each text (columns row and text) that holds one of these trigrams, ignoring case."""
    listed = ", ".join("'" + t.replace("'", "\\'") + "'" for t in trigrams)
    held = f"transform(array(lower(text)), t -> filter(array({listed}), g -> contains(t, g)))[0]"
    return rows.select("row", F.explode(F.expr(held)).alias("trigram"))


def candidates(rows: DataFrame, queries: dict[int, list[set[frozenset[str]]]]) -> DataFrame:
    """row and rules, the numbers of the rules whose queries the row's postings meet, as bits."""
    # One entry for each trigram of each alternative; its place there is a bit.
    terms, needs, clauses = [], [], []
    for rule, query in queries.items():
        clauses.append((rule, (1 << len(query)) - 1))
        for c, clause in enumerate(query):
            for a, trigrams in enumerate(sorted(map(sorted, clause))):
                needs.append((rule, c, a, (1 << len(trigrams[:60])) - 1))
                terms += [(g, rule, c, a, 1 << i) for i, g in enumerate(trigrams[:60])]
    spark = rows.sparkSession
    table = lambda values, columns: F.broadcast(spark.createDataFrame(values, columns))  # as long as the rules
    postings = trigram_postings(rows, sorted({t[0] for t in terms}))
    hits = postings.join(table(terms, "trigram string, rule int, clause int, way int, bit bigint"), "trigram")
    hits = hits.groupBy("row", "rule", "clause", "way").agg(F.bit_or("bit").alias("all"))
    met = hits.join(table(needs, "rule int, clause int, way int, all bigint"), ["rule", "clause", "way", "all"])
    met = met.groupBy("row", "rule").agg(F.bit_or(F.expr("shiftleft(1L, clause)")).alias("all"))
    met = met.join(table(clauses, "rule int, all bigint"), ["rule", "all"])
    return met.groupBy("row").agg(F.bit_or(F.expr("shiftleft(1L, rule)")).alias("rules"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of secrets in every text: doc_id and spans, an array of start, rule (its number) and end.

    Reads doc_id and text; other columns are ignored. Places count code points, and the end is excluded.
    Matches of one rule don't overlap; those of different rules may. Null texts count as empty, repeated rows
    get the same spans, and an empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    queries = {i: q for i, r in enumerate(rules) if (q := trigram_query(r.pattern))}
    if queries:
        # Stored, so that its size is known when the join is planned.
        few = stored(candidates(rows, queries), "candidates")
        rows = rows.join(few, "row", "left")
    parts = []
    for i, rule in enumerate(rules):
        # Rules are searched where their postings say so, or everywhere.
        may = f"rules & {1 << i} != 0" if i in queries else f"regexp_like(text, r'{rule.pattern}')"
        spans = f"""transform(filter({matches(rule.pattern)}, m -> {rule.check}),
            m -> named_struct('start', m.start, 'rule', {i}, 'end', m.start + char_length(m.value)))"""
        parts.append(F.expr(f"if({may}, {spans}, cast(array() AS {_SPANS}))"))
    return rows.select("doc_id", F.array_sort(reduce(F.concat, parts)).alias("spans"))


def listed(spans: str, rules: tuple[Rule, ...] = RULES) -> str:
    """SQL for the spans as kind:start:end, joined by commas."""
    kinds = ", ".join(f"'{r.kind}'" for r in rules)
    return f"array_join(transform({spans}, s -> concat_ws(':', array({kinds})[s.rule], s.start, s.end)), ',')"


def secret_counts(docs: DataFrame, base: int = 3) -> DataFrame:
    """Per document: how many spans the first rules found, base_sha256 (digest of these spans) and all spans."""
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.rule = {i})))").alias(f"n_{RULES[i].kind}") for i in range(base)]
    digest = F.sha2(F.expr(listed(f"filter(spans, s -> s.rule < {base})")), 256).alias("base_sha256")
    return find_secrets(docs).select("doc_id", *counts, digest, F.expr(listed("spans")).alias("spans"))
