"""Secrets in texts: known formats, and strings that look random next to ordinary names. DataFrame operations only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladle.llm.batches import quoted

# Known formats: what to look for, and the least length of a match (of an assignment: of the assigned value).
ASSIGNED = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LEAST = 6
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
# Strings that the character models judge: keys are rarely shorter.
NAME = "[A-Za-z0-9+/_-]"
NAME_LEAST = 20
SYMBOLS = 66
KINDS = ["assign", "access", "hex", "random"]

SPANS = "array<struct<start: int, rank: int, end: int>>"
BLOCK = 256


def _pieces(matches: Column, gaps: Column) -> Column:
    """Length of each match and of the text between it and the match before."""
    return F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.struct(
        F.length(g).alias("gap"), F.length(m).alias("size")))


def _spans(text: Column, pattern: str, rank: int) -> Column:
    """Start and end in characters of all matches from left to right.

    What stands between the matches tells where they lie. Lengths add up block by block, so work grows with the
    number of matches and not with its square.
    """
    pieces = _pieces(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK).cast("int")),
                         lambda b: F.slice(pieces, b * BLOCK + 1, F.lit(BLOCK)))

    def placed(at: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), F.expr(f"cast(array() as {SPANS})").alias("spans")), lambda done, p: F.struct(
            (done.at + p.gap + p["size"]).alias("at"), F.concat(done.spans, F.array(F.struct(
                (done.at + p.gap).alias("start"), F.lit(rank).alias("rank"), (done.at + p.gap + p["size"]).alias("end")))).alias("spans")))

    found = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{SPANS}>)").alias("spans")), lambda done, block: F.struct(
        (done.at + F.aggregate(block, F.lit(0), lambda n, p: n + p.gap + p["size"])).alias("at"),
        F.concat(done.spans, F.array(placed(done.at, block).spans)).alias("spans")), lambda done: F.flatten(done.spans))
    return F.when(text.rlike(pattern), found).otherwise(F.expr(f"cast(array() as {SPANS})"))


def _steps(text: Column) -> Column:
    """Every character of a string with the one after it, as one number."""
    codes = F.transform(F.split(text, ""), F.ascii)
    size = F.size(codes) - 1
    return F.zip_with(F.slice(codes, 1, size), F.slice(codes, 2, size), lambda a, b: a * 128 + b)


def random_strings(like: DataFrame, count: int = 20_000) -> DataFrame:
    """``count`` random strings (``value``) of letters, digits, + and /, the same at each call."""
    coded = F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256)))
    return like.sparkSession.range(count).select(F.regexp_replace(coded, "=", "").alias("value"))


def labelled_names(docs: DataFrame, text: str = "text", least: int = 12) -> DataFrame:
    """Strings of the texts (``value``) and whether they are secrets (``secret``), as the known formats tell.

    Secrets are values of assignments, access keys and hexadecimal keys; all other names of ``least`` characters or more are not.
    """
    body = quoted(text).cast("string")
    rest = body
    for pattern in (ASSIGNED, ACCESS, HEX):
        rest = F.when(rest.rlike(pattern), F.regexp_replace(rest, pattern, " ")).otherwise(rest)
    kinds = [F.regexp_extract_all(body, F.lit(p), F.lit(g)) for p, g in ((ASSIGNED, 2), (ACCESS, 0), (HEX, 0))]
    secret = F.when(body.rlike(f"{ASSIGNED}|{ACCESS}|{HEX}"), F.concat(*kinds))
    both = F.array(F.struct(F.lit(True).alias("secret"), secret.alias("values")), F.struct(
        F.lit(False).alias("secret"), F.regexp_extract_all(rest, F.lit(f"{NAME}{{{least},}}"), F.lit(0)).alias("values")))
    return docs.select(F.explode(both).alias("b")).select("b.secret", F.explode("b.values").alias("value"))


def _chances(seen: list[int]) -> list[float]:
    """Chance of each character after each other one; where few pairs were seen, that of the character alone counts more."""
    alone = [sum(seen[c::128]) + 1 for c in range(128)]
    total = sum(alone) - 128 + SYMBOLS
    after = [sum(seen[c:c + 128]) + SYMBOLS for c in range(0, 128 ** 2, 128)]
    return [(n + SYMBOLS * alone[i % 128] / total) / after[i // 128] for i, n in enumerate(seen)]


def train_secret_model(samples: DataFrame) -> list[float]:
    """Learn how much likelier each character follows another in random strings than in ordinary names.

    ``samples`` holds ``value`` and ``secret``. Three Markov chains over characters are learned: of the ordinary names, of the secrets, and
    of strings random by construction (:func:`random_strings`); the last two count half each, so secrets of one alphabet
    don't hide those of another. Only counts of character pairs reach the driver, 3 * 128 * 128 at most. Returns the log
    ratios, by 128 times the first character's code plus the next one's.
    """
    known = samples.where("secret is not null").select(F.col("secret").cast("int").alias("kind"), "value").unionByName(
        random_strings(samples).select(F.lit(2).alias("kind"), "value"))
    steps = known.where(F.col("value").rlike(f"^{NAME}{{2,}}$")).select("kind", F.explode(_steps(F.col("value"))).alias("step"))
    counts = [[0] * 128 ** 2 for _ in range(3)]
    for row in steps.groupBy("kind", "step").count().collect():
        counts[row.kind][row.step] = row["count"]
    return [math.log((secret + made) / 2 / name) for name, secret, made in zip(*map(_chances, counts))]


def secrecy(value: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a string: random against ordinary."""
    table = F.expr(f"cast(split('{' '.join(f'{x:.4g}' for x in model)}', ' ') as array<double>)")
    return F.aggregate(_steps(value), F.lit(0.0), lambda total, step: total + F.get(table, step))


def find_secrets(docs: DataFrame, model: list[float], name: str = "secrets", text: str = "text", least: float = 14.0) -> DataFrame:
    """Append ``name``: the ``kind``, ``start`` and ``end`` of each secret in the text, in characters from 0, end exclusive.

    Kinds are ``assign`` (a password, secret, token or API key with its value), ``access`` (access keys), ``hex`` (hexadecimal keys) and
    ``random``: other strings of 20 characters or more that the model of random strings explains better than that of
    ordinary names, by ``least`` or more in log-likelihood (14: a million to one). Spans are sorted by start, then by kind in this
    order. Null and empty texts have none. Rows stay as they are, repeated ones too; a column already called ``name`` is replaced.
    """
    body = F.coalesce(quoted(text).cast("string"), F.lit(""))
    kept = [quoted(c) for c in docs.columns if c.lower() != name.lower()]
    values = F.regexp_extract_all(body, F.lit(ASSIGNED), F.lit(2))
    assigned = F.when(body.rlike(ASSIGNED), F.filter(F.arrays_zip(_spans(body, ASSIGNED, 0).alias("span"), values.alias("value")),
                                                     lambda s: F.length(s["value"]) >= ASSIGNED_LEAST)["span"]).otherwise(F.expr(f"cast(array() as {SPANS})"))
    pattern = f"{NAME}{{{NAME_LEAST},}}"
    names = F.regexp_extract_all(body, F.lit(pattern), F.lit(0))
    judged = F.filter(F.arrays_zip(_spans(body, pattern, 3).alias("span"), names.alias("value")), lambda s: ~s["value"].rlike(
        f"{ACCESS}|{HEX}") & (secrecy(s["value"], model) >= least))["span"]
    random = F.when(body.rlike(pattern), judged).otherwise(F.expr(f"cast(array() as {SPANS})"))
    found = docs.select(*kept, assigned.alias("assigned spans"), F.concat(_spans(body, ACCESS, 1), _spans(body, HEX, 2)).alias("key spans"),
                        random.alias("random spans"))
    apart = F.filter("random spans", lambda r: ~F.exists("assigned spans", lambda a: (a.start < r.end) & (r.start < a.end)))
    spans = F.array_sort(F.concat("assigned spans", "key spans", apart))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return found.select(*kept, F.transform(spans, lambda s: F.struct(
        F.get(kinds, s["rank"]).alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias(name))
