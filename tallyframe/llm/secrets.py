"""Finding credentials in texts with an inverted index of trigrams.

Each rule's regular expression is turned into a Boolean query over trigrams that any match
must contain. Postings of these trigrams are intersected per document, and only documents
that satisfy a rule's query are searched with its expression. A rule without mandatory
trigrams searches every document. Everything runs on built-in Spark functions.
"""

from __future__ import annotations

import functools
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A pattern valid in Java and Python; group ``secret`` must have ``least`` characters or more."""

    kind: str
    pattern: str
    secret: int = 0
    least: int = 1


BASE64 = "[A-Za-z0-9+/=]"
BETWEEN = r"(?:\\r)?[^A-Za-z0-9+/=-]{0,20}+"
#: A private key up to its END line. Without one: its header fields, its lines, and one more word, as the last line can be short.
PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----(?:[^-]*+(?:-[^-]++){0,40}+-----END (?:[A-Z]+ )?PRIVATE KEY-----"
    rf"|(?:\s*+[A-Za-z0-9-]++: [^\r\n]*+){{0,8}}+(?:{BETWEEN}{BASE64}{{16,}}+)*+(?:{BETWEEN}{BASE64}++)?+)"
)
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
)
MOST_STRINGS = 64
RUN = 64


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Trigrams that any match contains, in lower case: all clauses must hold; a clause holds
    if all trigrams of one of its alternatives are present. No clause: nothing is mandatory.
    """
    clauses: list[set[str]] = []

    def close(strings: set[str]) -> set[str]:
        if min(map(len, strings)) >= 3:
            clauses.append(strings)
        return {""}

    def strings_of(node) -> set[str] | None:
        """The strings that a part of the expression can match, if they are few."""
        kind, value = node
        if kind == op.LITERAL:
            return {chr(value).lower()}
        if kind == op.IN and all(k == op.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind == op.SUBPATTERN:
            return joined(value[-1])
        if kind == op.BRANCH:
            each = [joined(x) for x in value[1]]
            return None if None in each else set().union(*each)
        if kind == op.MAX_REPEAT and value[1] == 1:
            inner = joined(value[2])
            return inner and inner | ({""} if value[0] == 0 else set())
        return None

    def joined(nodes) -> set[str] | None:
        out = {""}
        for node in nodes:
            more = strings_of(node)
            if more is None or len(out) * len(more) > MOST_STRINGS:
                return None
            out = {a + b for a in out for b in more}
        return out

    def walk(nodes, strings: set[str]) -> set[str]:
        for node in nodes:
            more = strings_of(node)
            if more is not None and len(strings) * len(more) <= MOST_STRINGS:
                strings = {a + b for a in strings for b in more}
            elif node[0] == op.SUBPATTERN:
                strings = walk(node[1][-1], strings)
            else:
                strings = close(strings)
        return strings

    close(walk(_parser.parse(pattern), {""}))
    return [[sorted({s[i : i + 3] for i in range(len(s) - 2)}) for s in sorted(strings)] for strings in clauses]


def postings(documents: DataFrame, grams: list[str]) -> DataFrame:
    """``gram, doc_id``: the documents that contain each trigram, in either case."""
    text = F.lower("text")
    present = F.filter(F.array(*map(F.lit, grams)), lambda g: F.contains(F.col("lower"), g))
    return documents.select("doc_id", text.alias("lower")).select("doc_id", F.explode(present).alias("gram"))


def _holds(query: list[list[list[str]]]) -> Column:
    """Whether the trigrams in column ``grams`` satisfy a query."""
    both, either = lambda a, b: a & b, lambda a, b: a | b
    clause = lambda c: functools.reduce(either, [functools.reduce(both, [F.array_contains("grams", g) for g in grams]) for grams in c])
    return functools.reduce(both, map(clause, query), F.lit(True))


def _spans(rule: Rule) -> Column:
    """The rule's leftmost, non-overlapping matches as ``kind, start, end`` in characters.

    The text between matches and the matches themselves give the positions.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split("text", rule.pattern, -1), lambda x: F.char_length(x))
    whole = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda x: F.char_length(x))
    secret = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.secret)), lambda x: F.char_length(x))
    parts = F.arrays_zip(between.alias("gap"), whole.alias("size"), secret.alias("secret"))
    length = lambda x: x["gap"] + F.coalesce(x["size"], F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,secret:int>>")

    def step(state, x):
        end = state["at"] + length(x)
        span = F.struct((state["at"] + x["gap"]).alias("start"), end.alias("end"), x["secret"].alias("secret"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def placed(parts: Column) -> Column:
        """Adding to an array copies it, so matches are placed in short runs, after the runs' own starts."""
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / RUN).cast("int")), lambda i: F.slice(parts, i * RUN + 1, RUN))
        sizes = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda total, x: total + length(x)))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)), lambda at: F.slice(at, 1, F.size(at) - 1))
        return F.flatten(F.zip_with(runs, starts, lambda run, at: F.aggregate(run, F.struct(at.alias("at"), none.alias("spans")), step, lambda s: s["spans"])))

    # As the one element of an array, the parts are computed once and not for every run.
    found = F.flatten(F.transform(F.array(parts), placed))
    long_enough = F.filter(found, lambda x: x["secret"] >= rule.least)
    return F.transform(long_enough, lambda x: F.struct(x["start"].alias("start"), F.lit(rule.kind).alias("kind"), x["end"].alias("end")))


def _unused(rows: DataFrame, name: str) -> str:
    """``name`` after as many underscores as make it differ from all columns."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``documents`` plus ``secrets``, an array of ``start, kind, end``.

    Spans are in characters, end exclusive, ordered by start and then by the order of the
    rules; spans of different rules may overlap. A null text has none. An existing column
    ``secrets`` is replaced. Repeated rows each get their result.
    """
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    grams = sorted({g for query in queries.values() for clause in query for one in clause for g in one})
    own = documents.drop("secrets")
    key, flags = (_unused(own, name) for name in ("key", "held"))
    held = F.struct(*[_holds(query).alias(rule.kind) for rule, query in queries.items() if query])
    candidates = postings(documents, grams).groupBy("doc_id").agg(F.collect_set("gram").alias("grams")).select(F.col("doc_id").alias(key), held.alias(flags)) if grams else None
    if candidates is not None:
        wanted = functools.reduce(lambda a, b: a | b, [F.col(f"{flags}.{rule.kind}") for rule, query in queries.items() if query])
        own = own.join(candidates.where(wanted).hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col(key)), "left")
    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    found = [F.coalesce(F.when(F.col(f"{flags}.{rule.kind}"), _spans(rule)) if query else _spans(rule), none) for rule, query in queries.items()]
    order = F.create_map(*[x for i, rule in enumerate(rules) for x in (F.lit(rule.kind), F.lit(i))])
    ordered = F.array_sort(F.transform(F.concat(*found), lambda x: F.struct(x["start"].alias("start"), order[x["kind"]].alias("rank"), x["end"].alias("end"))))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    secrets = F.transform(ordered, lambda x: F.struct(x["start"].alias("start"), F.element_at(kinds, x["rank"] + 1).alias("kind"), x["end"].alias("end")))
    return own.withColumn("secrets", secrets).drop(key, flags)


def redact(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replaces every span listed in ``secrets`` by ``mark`` in ``text``; overlapping spans get one."""

    def step(state, x):
        new = x["start"] >= state["at"]
        more = F.when(new, F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, x["start"] - state["at"]), F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), more.alias("out"))

    done = lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.char_length("text")))
    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, done)
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))
