"""URL rules, personal data, source mixing and the pipeline. All addresses and numbers are made up for the tests."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from featurelab.llm import mixing, personal_data, url_rules


def test_longest_rule_decides(spark):
    urls = {
        "http://a.org/x": ("a.org", "/x", "org/", "allow"), "HTTP://WWW.Example.ORG/es/1?q=/en/": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "x://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", "block"), "x://notexample.org/en/12": ("notexample.org", "/en/12", "org/", "allow"),
        "x://example.org": ("example.org", "", None, "allow"), "x://b.com/de/": ("b.com", "/de/", "com/de/", "block"), "x://b.com/DE/": ("b.com", "/DE/", None, "allow"),
        "x://b.net/x.org/es/": ("b.net", "/x.org/es/", None, "allow"), "x://my-casino.net/": ("my-casino.net", "/", None, "block"), "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://c.com/fr/" + "y" * 70_000: ("c.com", "/fr/" + "y" * 70_000, "com/fr/", "allow"),
        "x://é.com/de/ü": ("é.com", "/de/ü", "com/de/", "block")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    found = url_rules.judge_urls(pages).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_many_wildcard_rules_match_like_regular_expressions():
    draw = random.Random(1)
    text = lambda n, chars: "".join(draw.choice(chars) for _ in range(n))
    rules = [url_rules.UrlRule(text(3, "ab*"), "/" + text(3, "ab*"), "block") for _ in range(60)]
    automaton = url_rules.RuleAutomaton(rules)
    hosts, paths = [text(draw.randint(0, 6), "ab.") for _ in range(500)], ["/" + text(draw.randint(0, 6), "ab") for _ in range(500)]
    won = automaton.match(*url_rules._symbol_streams(pa.array(hosts), pa.array(paths)))
    glob = lambda g: ".*".join(map(re.escape, g.split("*")))
    fits = lambda r, h, p: re.fullmatch(r"(.*)\." + glob(r.host), "." + h) and re.match(glob(r.path), p)
    assert won.tolist() == [max((i for i, r in enumerate(rules) if fits(r, h, p)), default=-1) for h, p in zip(hosts, paths, strict=True)]


@pytest.mark.parametrize(("text", "kind", "found"), [
    ("mail john dot smith at example dot com now", "email", "john dot smith at example dot com"),
    ("bob [at] site (dot) org!", "email", "bob [at] site (dot) org"),
    ("jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
    ("plus four four two zero seven nine four six zero nine", "phone", "plus four four two zero seven nine four six zero nine"),
    ("call + four four two zero seven nine four six zero nine.", "phone", "+ four four two zero seven nine four six zero nine"),
    ("john ( at ) example.com", "email", "john ( at ) example.com"),
    ("john [ at ] example.com", "email", "john [ at ] example.com"),
    ("jоhn (at) exаmple.com", "email", "jоhn (at) exаmple.com"),
    ("jо\u200bhn@example.com", "email", "jо\u200bhn@example.com"),
    ("john@example[.]com", "email", "john@example[.]com"),
    ("look at john dot smith at example dot com at noon", "email", "john dot smith at example dot com"),
    ("host 192 dot 168 dot 0 dot 1", "ip", "192 dot 168 dot 0 dot 1"),
    ("one nine two dot one six eight dot zero dot one", "ip", "one nine two dot one six eight dot zero dot one"),
    ("card four one one one 1111 1111 1111", "card", "four one one one 1111 1111 1111"),
    ("card ٤١١١ ١١١١ ١١١١ ١١١١", "card", "٤١١١ ١١١١ ١١١١ ١١١١"),
])
def test_disguised_data_is_found_in_place(text, kind, found):
    spans = personal_data.disguised_spans(text, personal_data.plain_spans(text))
    assert [(k, text[a:b]) for k, a, b in spans] == [(kind, found)]


def test_plain_prose_has_no_disguised_data():
    for text in ("Meet me at noon. Connect the dot at home.", "one or two or three of them", "look at site.com", "3 apples @ 2.50 each", "two plus two", ""):
        assert personal_data.disguised_spans(text, personal_data.plain_spans(text)) == []


@pytest.mark.parametrize("unit", ["a dot ", "a dot a at ", "a (at) b.c at ", "1 dot ", "( ", "one ", "a@", "+1 "])
def test_long_texts_of_repeated_marks_take_linear_time(unit):
    started = time.process_time()
    personal_data.all_spans(unit * (1_000_000 // len(unit)))
    assert time.process_time() - started < 5


def test_plain_finds_follow_their_patterns():
    """Random texts of the characters that matter, against the patterns searched one by one."""

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    digits = lambda found: re.sub("[^0-9]", "", found)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(n) <= 255 for n in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    }
    rng = np.random.default_rng(8)
    for letters in ("a@.-b+ ", "0125.. a", "0123456789- ", "+0123 ().-", "a1@.+- 5(é"):
        for text in ("".join(rng.choice(list(letters), rng.integers(1, 60))) for _ in range(2000)):
            expected = [(k, *m.span()) for k, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m[0])]
            assert personal_data.plain_spans(text) == sorted(expected, key=lambda s: (s[1], list(kinds).index(s[0])))


def test_a_disguised_find_covers_its_plain_part(spark, documents):
    rows = documents((1, "mail jоhn@example.com now"), (2, "a@b.example dot com"))
    assert [r[0] for r in rows.select(personal_data.mask_personal_data(F.col("text"))).collect()] == ["mail [email] now", "[email]"]
    found = personal_data.find_personal_data(rows.union(rows)).where("doc_id = 1").collect()
    assert [(r["n_email"], r["n_disguised"], r["n_found"], r["spans"]) for r in found] == [(1, 1, 2, "email:5:21,email:7:21")] * 2
    assert personal_data.find_personal_data(rows.limit(0)).count() == 0


def test_masking_keeps_the_rest(spark, documents):
    rows = documents((1, "é a@b.co, 10.0.0.1 and 4111 1111 1111 1111 or +49 30 1234567."), (2, None), (3, ""), (4, "300.1.1.1 1234"))
    found = rows.select(personal_data.mask_personal_data(F.col("text"))).collect()
    assert [r[0] for r in found] == ["é [email], [ip] and [card] or [phone].", None, "", "300.1.1.1 1234"]
    digest = personal_data.find_personal_data(rows).orderBy("doc_id").collect()
    assert digest[0]["spans"] == "email:2:8,ip:10:18,card:23:42,phone:46:60" and digest[1]["spans"] == ""


def _budgets(spark, tokens, targets):
    held = spark.createDataFrame([(*leaf, n) for leaf, n in tokens.items()], "domain string, lang string, source string, n long")
    return {tuple(r)[:3]: r["budget"] for r in mixing.source_budgets(held, targets).collect()}


def test_shortage_goes_to_siblings_first(spark):
    tokens = {("d1", "en", "a"): 10, ("d1", "en", "b"): 1000, ("d2", "en", "c"): 1000}
    budgets = _budgets(spark, tokens, mixing.MixTargets(share=400 / 2010, epochs=1))
    assert budgets == {("d1", "en", "a"): 10, ("d1", "en", "b"): 190, ("d2", "en", "c"): 200}
    few = _budgets(spark, {**tokens, ("d1", "en", "b"): 50}, mixing.MixTargets(share=400 / 1060, epochs=1))
    assert few == {("d1", "en", "a"): 10, ("d1", "en", "b"): 50, ("d2", "en", "c"): 340}


def test_budgets_equal_sharing_node_by_node(spark):
    """Against a plain descent that hands out each node's amount in turns until nobody can take more."""
    rng = random.Random(6)
    tokens = {(f"d{rng.randrange(3)}", f"l{rng.randrange(3)}", f"s{i}"): rng.choice([1, 30, 400, 9000]) for i in range(60)}
    targets = mixing.MixTargets(share=0.7, epochs=2, weights={"domain": {"d0": 5.0}, "lang": {"l1": 0.5}, "source": {"s3": 0.0, "s4": 9.0}})

    def descend(path, amount):
        if len(path) == 3:
            return {path: amount}
        room, weight = {}, {}
        for leaf, n in tokens.items():
            if leaf[: len(path)] == path:
                name = leaf[len(path)]
                weight[name] = targets.weights[mixing.LEVELS[len(path)]].get(name, 1.0)
                room[name] = room.get(name, 0) + (0 if leaf[2] == "s3" else 2 * n)
        given = dict.fromkeys(room, 0.0)
        while amount > 1e-7 and (hungry := [x for x in room if room[x] - given[x] > 1e-9 and weight[x]]):
            unit = amount / sum(weight[x] for x in hungry)
            for x in hungry:
                part = min(weight[x] * unit, room[x] - given[x])
                given[x] += part
                amount -= part
        return {leaf: n for x, part in given.items() for leaf, n in descend((*path, x), part).items()}

    expected = descend((), 0.7 * sum(tokens.values()))
    found = _budgets(spark, tokens, targets)
    assert found.keys() == expected.keys() and all(abs(found[leaf] - n) <= 0.51 for leaf, n in expected.items())


def test_mix_takes_a_prefix_that_just_meets_each_budget(spark, documents):
    docs = documents(*[(i, "w " * (1 + i % 7), "en", "ab"[i % 2]) for i in range(400)], (900, None), (901, " "), (902, "w", None, None))
    for share, epochs in ((0.3, 1), (1.5, 3)):
        targets = mixing.MixTargets(share=share, epochs=epochs, weights={"source": {"a": 3.0}})
        rows = mixing.mix_sources(docs.withColumn("copies", F.lit("clash")), targets).collect()
        held = {("other", "en", s): sum(1 + i % 7 for i in range(400) if "ab"[i % 2] == s) for s in "ab"} | {("other", "unknown", "unknown"): 1}
        for leaf, budget in _budgets(spark, held, targets).items():
            taken = sum(r["n_tokens"] * r["copies"] for r in rows if (r["source"] or "unknown") == leaf[2])
            assert budget <= taken < budget + 7 or taken == budget
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_pipeline_runs_on_small_tables(spark, small_dir):
    mixed = corpus_pipeline.run(spark, small_dir)
    assert 0 < mixed.count() < 200 and {"doc_id", "text", "copies"} <= set(mixed.columns)


def test_texts_that_share_an_id_are_deduplicated_apart(spark, documents):
    one, two = (" ".join(f"{name}{i}" for i in range(40)) for name in "ab")
    docs = documents((1, one), (2, one), (2, two), (3, two), (4, "alone"), (4, "alone"), (None, one))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (4, "alone"), (None, one)], key=str)


def test_pipeline_stages_keep_a_column_named_row(spark, tmp_path):
    """Made-up documents; the third holds a benchmark item, the second copies the first."""
    item = "the quick brown fox jumps over the lazy dog near a quiet river"
    texts = ["one two three four five six seven", "one two three four five six seven", f"so {item} it was", None, ""]
    docs = spark.createDataFrame([(i, t, 10 * i) for i, t in enumerate(texts)] + [(None, None, 7)], "doc_id long, text string, row long")
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, corpus_pipeline.drop_near_duplicates(spark, docs, ""), str(tmp_path))
    assert clean.columns == docs.columns
    assert {tuple(r) for r in clean.collect()} == {(0, texts[0], 0), (3, None, 30), (4, "", 40), (None, None, 7)}
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs.limit(0), str(tmp_path)).collect() == []
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").collect() == []
