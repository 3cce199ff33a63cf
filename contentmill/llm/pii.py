"""Find personal data: fixed forms first, then identifiers that stand in the same contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their form. They are the seeds. What
stands around them becomes lexical patterns: a label with its mark ("card no:"), or the two or three words
before or behind ("call me on"). Patterns are scored by how many of their values are known. Values of trusted
patterns become known in turn, which lets further patterns be trusted, until a round adds no value.
Everything here is a DataFrame or SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentmill.llm.components import stored
from contentmill.llm.matches import matches

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
#: A pattern is trusted from so many known values, if they make up this share of all its values.
SUPPORT, TRUST = 3, 0.5
#: Code points next to a value in which its patterns are looked for.
REACH = 48

_LOCAL = "[A-Za-z0-9._%+-]"
# Each of these finds what the plain form finds, in linear time: a match can't begin inside a run that
# has just been tried, and repetition never gives back. Card numbers of a wrong length are passed over.
_FORMS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_CHECKS = {
    "email": "true",
    "ip": "forall(split(m.value, '[.]'), p -> coalesce(try_cast(p AS int) <= 255, false))",
    "card": """aggregate(
        split(reverse(regexp_replace(m.value, '[^0-9]', '')), ''), named_struct('sum', 0, 'twice', false),
        (a, d) -> named_struct('sum', a.sum + if(a.twice, int(d) * 2 - if(int(d) > 4, 9, 0), int(d)), 'twice', NOT a.twice),
        a -> a.sum % 10 = 0)""",
    "phone": "length(regexp_replace(m.value, '[^0-9]', '')) BETWEEN 9 AND 15",
}
#: A label's last mark and a value with four digits or an @, which may go on after single spaces.
_LABELLED = r"[:=#]\s{0,2}(?=(?:[^0-9\s]*+[0-9]){4}|[^\s@]*+@)[A-Za-z0-9+(][A-Za-z0-9@._+()-]*+(?:\x20[0-9()][0-9()-]*+)*+"
#: Numbers of seven digits or more and addresses, for which words alone may speak.
_PLAIN = (r"(?<![\p{L}0-9])[+(]?[0-9](?:[\x20().-]{0,2}+[0-9]){6,18}+(?![\p{L}0-9])"
          rf"|(?<!{_LOCAL}){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+")
_WORD = r"[\p{L}\x27-]+"
_SPAN = "array<struct<kind: string, start: int, end: int>>"
_FOUND = "array<struct<patterns: array<string>, value: string, start: int, end: int>>"
#: Words alone don't make a number an address, or the other way round. A label does.
_FITS = "endswith(pattern, ':') OR (kind = 'email') = contains(value, '@')"


def _base_spans(kind: str) -> Column:
    pattern = _FORMS[kind]
    spans = f"""transform(filter({matches(pattern)}, m -> {_CHECKS[kind]}),
        m -> named_struct('kind', '{kind}', 'start', m.start, 'end', m.start + char_length(m.value)))"""
    return F.expr(f"if(regexp_like(text, r'{pattern}'), {spans}, cast(array() AS {_SPAN}))")


def _values_in_context() -> Column:
    """Values that may be identifiers, with their patterns in lower case: a label of one or two words and
    its mark; or the last two and three words before them, and the first two and three behind."""
    label = rf"lower(regexp_extract(right(m.before, {REACH}), r'((?:[\p{{L}}.-]+\x20)?[\p{{L}}.-]+)\x20?$', 1))"
    value, mark = r"regexp_replace(m.value, r'^[:=#]\s*|[^A-Za-z0-9]+$', '')", r"regexp_extract(m.value, r'^[:=#]\s*', 0)"
    labelled = f"""transform({matches(_LABELLED)}, m -> named_struct(
        'patterns', filter(array({label} || ':'), p -> p != ':'), 'value', {value},
        'start', m.start + char_length({mark}), 'end', m.start + char_length({mark}) + char_length({value})))"""
    before = [rf"lower(regexp_extract(right(m.before, {REACH}), r'(?:^|\s)((?:{_WORD}\s){{{n}}}{_WORD})\s$', 1)) || ' _'" for n in (1, 2)]
    behind = [rf"'_ ' || lower(regexp_extract(left(m.behind, {REACH}), r'^\s({_WORD}(?:\s{_WORD}){{{n}}})(?![\p{{L}}\x27-])', 1))" for n in (1, 2)]
    plain = f"""transform({matches(_PLAIN)}, m -> named_struct(
        'patterns', filter(array({', '.join(before + behind)}), p -> char_length(p) > 2), 'value', m.value,
        'start', m.start, 'end', m.start + char_length(m.value)))"""
    each = [f"if(regexp_like(text, r'{p}'), {found}, cast(array() AS {_FOUND}))" for p, found in ((_LABELLED, labelled), (_PLAIN, plain))]
    return F.expr(f"filter(concat({', '.join(each)}), v -> size(v.patterns) > 0)")


def trusted_patterns(values: DataFrame) -> DataFrame:
    """Patterns and the kind of their values, from rows of pattern, value and kind (null if unknown)."""
    graph = stored(values.groupBy("pattern", "value").agg(F.min("kind").alias("kind")), "patterns")
    total = graph.groupBy("pattern").agg(F.count("*").alias("total"))
    known, before = graph.where("kind is not null").select("value", "kind").distinct(), None
    while True:
        scores = graph.select("pattern", "value").join(known, "value").groupBy("pattern", "kind").agg(F.count("*").alias("n"))
        best = scores.groupBy("pattern").agg(F.max(F.struct("n", "kind")).alias("best"))
        trusted = best.join(total, "pattern").where((F.col("best.n") >= SUPPORT) & (F.col("best.n") >= TRUST * F.col("total")))
        trusted = stored(trusted.select("pattern", F.col("best.kind").alias("kind")), "trusted")
        found = graph.select("pattern", "value").join(trusted, "pattern").where(_FITS).select("value", "kind")
        known = stored(known.union(found).distinct(), "known")
        size = known.count()
        if size == before:
            return trusted
        before = size


def find_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text, in code points with the end excluded.

    Reads doc_id and text. Returns doc_id, row (a key of id and text), base (spans found by form) and
    spans (these and those found by context), both in the order of KINDS, then start; one row per input
    row. Null texts count as empty. Repeated rows get the same spans.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    scanned = rows.select("doc_id", "row", F.concat(*map(_base_spans, KINDS)).alias("base"), _values_in_context().alias("found"))
    scanned = stored(scanned, "spans")
    values = scanned.where("size(found) > 0").select("row", F.explode("found").alias("v")).select("row", "v.*")
    # A value is known if it has one of the forms.
    form = F.get(F.concat(*map(_base_spans, KINDS)), F.lit(0))["kind"]
    values = stored(values.withColumn("text", F.col("value")).withColumn("kind", form).drop("text"), "values")
    values = values.withColumn("pattern", F.explode("patterns")).drop("patterns")
    more = values.where("kind is null").drop("kind").join(trusted_patterns(values), "pattern").where(_FITS)
    more = more.groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    every = f"concat(base, coalesce(more, cast(array() AS {_SPAN})))"
    by_kind = ", ".join(f"array_sort(filter({every}, s -> s.kind = '{k}'))" for k in KINDS)
    return scanned.join(more, "row", "left").select("doc_id", "row", "base", F.expr(f"concat({by_kind})").alias("spans"))


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each kind were found by form, base_sha256 (digest of these spans as
    kind:start:end, joined by commas) and spans (all spans, joined likewise)."""
    counts = [F.expr(f"bigint(size(filter(base, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in KINDS]
    return find_spans(docs).select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def mask(docs: DataFrame) -> DataFrame:
    """docs with every span of personal data in text replaced by its kind in brackets."""
    found = find_spans(docs).where("size(spans) > 0").select(F.col("row").alias("_row"), F.col("spans").alias("_spans")).dropDuplicates(["_row"])
    masked = """aggregate(
        array_sort(transform(_spans, s -> named_struct('start', s.start, 'end', s.end, 'kind', s.kind))),
        named_struct('out', '', 'at', 0),
        (a, s) -> if(s.start < a.at, named_struct('out', a.out, 'at', greatest(a.at, s.end)), named_struct(
            'out', concat(a.out, substring(text, a.at + 1, s.start - a.at), '[', upper(s.kind), ']'), 'at', s.end)),
        a -> concat(a.out, substring(text, a.at + 1)))"""
    joined = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(found, "_row", "left")
    return joined.withColumn("text", F.expr(f"if(_spans IS NULL, text, {masked})")).select(*docs.columns)
