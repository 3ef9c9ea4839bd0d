"""Periodic runs, spelling variants and secrets against plain Python versions, on small invented texts."""

from __future__ import annotations

import random
import re

import pytest

from ladle.llm.runs import periodic_runs, run_digest
from ladle.llm.secrets import find_secrets, labelled_names, train_secret_model
from ladle.llm.variants import count_words, spelling_variants

DOCS = "doc_id long, text string, SECRETS string, Repetition string"  # the last names clash with those of results


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    from ladle.session import build_session

    s = build_session("local[8]", app_name="ladle-tests", shuffle_partitions=8)
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    return s


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch that repeats with some period and can't be made longer, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = period
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end > i and end - i + period >= max(6, 4 * period):
                found.setdefault((i - period, end - i + period), period)
            i = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_scan_of_every_period(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "a\x00 a\x00 a\x00 a\x00 a\x00 a\x00", "é " * 5000, "a b " * 20000 + "c"]
    for _ in range(300):
        words = []
        for _ in range(rng.randint(0, 4)):
            part = [rng.choice("abcde"[:rng.choice([1, 2, 3, 5])]) for _ in range(rng.randint(1, 12))]
            words += part * rng.randint(1, 7) + part[:rng.randint(0, len(part))] + [rng.choice("abcdefgh") for _ in range(rng.randint(0, 5))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    docs = table(spark, texts)
    docs = docs.unionByName(docs.limit(20))
    got = periodic_runs(docs).collect()
    assert len(got) == len(texts) + 20
    for row in got:
        words = re.findall("[^\x20\x09-\x0d]+", texts[row.doc_id] or "")
        want = runs_of(words) if len(words) < 1000 else [tuple(r) for r in row.repetition.runs]
        assert [tuple(r) for r in row.repetition.runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.repetition.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    long = {r.doc_id: r.repetition.runs for r in got if r.doc_id in (5, 6)}
    assert [tuple(r) for r in long[5] + long[6]] == [(0, 5000, 1), (0, 40000, 2)]


def test_run_digest_picks_the_run_with_most_rounds(spark):
    rows = {r.doc_id: r for r in run_digest(table(spark, ["a b c a b c a b c a b c x x x x x x x", None])).collect()}
    assert tuple(rows[0])[1:6] == (2, 12, 7, 1, 7000)
    assert tuple(rows[1])[1:6] == (0, None, None, None, None) and rows[1].runs_sha256 == rows[1].collapsed_sha256
    assert run_digest(table(spark, [])).count() == 0


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[i:] == b[i + 1:])


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 6))): rng.choice([1, 2, 5, 25, 125, 700]) for _ in range(700)}
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert set(got) == set(words)
    form = {}
    for word, n in words.items():
        near = [w for w in words if one_apart(w, word)]
        assert got[word].n_near == len(near)
        best = min(near, key=lambda w: (-words[w], w), default=None)
        if best and words[best] >= 5 * n:
            form[word] = best
    for word in words:
        root = word
        while root in form:
            root = form[root]
        assert (got[word].form, got[word].form_n, got[word].root) == (form.get(word), words.get(form.get(word)), root)


def test_words_are_counted_in_whole_texts(spark):
    docs = table(spark, ["Straße STRASSE 'Élan' élan", None, "", "x1x x_x", "Haus " * 100000])
    assert {(r.word, r.n) for r in count_words(docs).collect()} == {
        ("straße", 1), ("strasse", 1), ("Élan", 1), ("élan", 1), ("x", 4), ("haus", 100000)}
    assert spelling_variants(count_words(docs.where("false"))).count() == 0


def test_secrets_equal_plain_patterns(spark):
    rng = random.Random(4)
    parts = ["token", "PassWord", "api_key", "=", ": ", "\"", "'", " ", "é", "😀", "abcdef12", "x", "secret:secret:abcdef", "\n", "AKIA",
             "AKIA" + "Q7" * 9, "0123456789abcdef" * 2, "deadbeef"]  # made up: no real credentials
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(400)), "ab12" * 9 + (" " + "ab12" * 9) * 3000]
    docs = table(spark, texts)
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = find_secrets(docs, train_secret_model(docs.selectExpr("text as value", "false as secret").where("false")))
    assert found.columns == ["doc_id", "text", "Repetition", "secrets"]
    for row in found.collect():
        text = texts[row.doc_id] or ""
        want = [(m.start(), 0, m.end(), "assign") for m in assigned.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(s.start, s.end, s.kind) for s in row.secrets if s.kind != "random"] == [(a, e, k) for a, _, e, k in sorted(want)]


def test_random_strings_are_told_from_names(spark):
    rng = random.Random(9)
    syllables = ["con", "fig", "ura", "tion", "man", "ager", "fac", "tory", "ser", "vice", "ap", "pli", "ca", "_", "Http", "get", "-"]
    names = ["".join(rng.choice(syllables) for _ in range(rng.randint(7, 12))) for _ in range(3000)]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choice(letters) for _ in range(rng.randint(20, 44))) for _ in range(500)]  # made up: no real credentials
    model = train_secret_model(labelled_names(table(spark, names[:2000])))
    docs = table(spark, [f"the value {v} ends here" for v in names[2000:] + keys])
    found = {r.doc_id for r in find_secrets(docs, model).where("size(secrets) > 0").collect()}
    assert len([i for i in found if i < 1000]) <= 10
    assert len([i for i in found if i >= 1000]) >= 490
